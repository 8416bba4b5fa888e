"""L2-normalized TF-IDF vectors of unigrams and bigrams, used for movie similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.text import build_similarity_text, tokenize_unicode
from matinee.operators.joins import lookup_join, spread
from matinee.session import run_concurrently
from matinee.sources.tables import materialize

MIN_DOC_FREQ = 2


def ngram_tfidf(
    movies: DataFrame, stop_words: DataFrame, least_films: int = MIN_DOC_FREQ
) -> DataFrame:
    """Compute the TF-IDF ``weight`` per movie and ``term``, along with the term's document frequency (``df``).

    Terms are the unigrams and bigrams of the title and genres after stop word removal. All windows are partitioned
    by movie, so the work per movie does not depend on the size of the catalog.
    """
    tokens = spread(movies, "movie_id").select(
        "movie_id",
        F.posexplode(tokenize_unicode(build_similarity_text("title", "genres"))).alias(
            "place", "word"
        ),
    )
    tokens = lookup_join(tokens, stop_words, "word", "left_anti").selectExpr(
        "movie_id",
        "word",
        "word || ' ' || lead(word) OVER (PARTITION BY movie_id ORDER BY place) AS pair",
    )
    terms = tokens.selectExpr("movie_id", "explode(array(word, pair)) AS term").filter(
        "term IS NOT NULL"
    )
    term_freqs = terms.groupBy("movie_id", "term").agg(F.count("*").alias("tf"))
    counts, num_movies = run_concurrently(
        movies.sparkSession, lambda: materialize(term_freqs), movies.count
    )

    vocabulary = (
        counts.groupBy("term")
        .agg(F.count("*").alias("df"))
        .filter(f"df >= {least_films}")
    )
    raw_weights = lookup_join(counts, vocabulary, "term").selectExpr(
        "*", f"tf * (ln({num_movies + 1} / (df + 1)) + 1) AS raw"
    )
    # Sum in term order so that movies with identical text get identical floating-point weights.
    movie_window = "PARTITION BY movie_id ORDER BY term ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return raw_weights.selectExpr(
        "movie_id",
        "term",
        f"raw / sqrt(sum(raw * raw) OVER ({movie_window})) AS weight",
        "df",
    )
