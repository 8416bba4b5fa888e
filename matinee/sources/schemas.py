"""Explicit DDL schemas for every input table. Schema inference is not used."""

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES = "movie_id BIGINT, title STRING, genres STRING"
TAGS = "user_id BIGINT, movie_id BIGINT, tag STRING, ts BIGINT"
RATING_EVENTS = f"{RATINGS}, drop_no INT"
FEEDBACK_EVENTS = "event_id BIGINT, user_id BIGINT, movie_id BIGINT, reaction STRING"
BROWSE_REQUESTS = (
    "request_id BIGINT, user_id BIGINT, genres ARRAY<STRING>, year_min INT, year_max INT, min_avg DOUBLE, "
    "min_votes INT, strategy STRING, w_weighted DOUBLE, w_average DOUBLE, w_votes DOUBLE, "
    "search_query STRING, picked_title STRING"
)
CANDIDATE_SCORES = "user_id BIGINT, recommender STRING, movie_id BIGINT, score DOUBLE"
POSTER_RESULTS = (
    "match_title STRING, release_year INT, result_no INT, poster_path STRING"
)
POSTER_CACHE = "movie_id BIGINT, poster_url STRING"
STOP_WORDS = "word STRING"
EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>"
TEXT_LINES = "dataset STRING, raw_line STRING"
DAT_LINES = "dataset STRING, raw_line BINARY"
