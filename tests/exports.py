"""Builders for small test exports. All rows are synthetic."""

import random
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from matinee.sources.layout import EXPORT_SCHEMAS
from tests.odd_lines import DAT_LINES, TEXT_LINES
from tests.support import arrow_table

GUEST, COMPLETIST, GRUMBLER = 7, -3, 11
HOT_MOVIE_ID = 2**40
MAX_ID = 2**63 - 1

WORDS = "red ring cold storm café night über river the of story 2049 x rose_bud ночь 映画 king's".split()
GENRES = [
    "Drama",
    "Drama",
    "Comedy",
    "Sci-Fi",
    "Road Movie",
    "Horror",
    "drama",
    " Drama",
    "",
    " ",
    "*",
]
GENRE_FILTERS = [
    [],
    [],
    [],
    ["Drama"],
    ["Comedy", "Drama", "Comedy"],
    [None],
    ["", None],
    ["*"],
    ["Unknown"],
]
EDGE_CASE_TITLES = [
    "",
    " ",
    "(1995)",
    "Cold Ring (1966)",
    "Cold Ring (1966) ",
    "Cold Ring (1966)　",
    "Cold Ring (1966)\n",
    "(1995) Backwards",
    "Year Zero (0000)",
    "Early (1800)",
    "Digits (١٩٩٥)",
    " `Ticked` Title (2001)",
    'Star*Tilde ~ "Quoted", 100% + more 🎬 and on and on and on (2010)',
    "The Of",
    "storm " * 150 + "(1999)",
]
SEARCH_QUERIES = [
    *(
        None,
        "",
        " 　",
        " RING ",
        "ri",
        "x",
        "é",
        "café",
        "cafe",
        "ночь",
        "🎬 a",
        "cold ring (1966)",
        "(1966)",
    ),
    *(
        "ring (",
        "*ring",
        "+",
        "?",
        "[",
        "a{2",
        "ring|storm",
        "ring|",
        "^cold",
        "drama$",
        "cold.*Drama",
        "19[69][0-9]",
    ),
    *(
        "colde? ring",
        "ringx*",
        "sto+rm",
        "(cold|red) ring",
        "(zzz)?ring",
        r"\(1966\)",
        r"ring\|zzz",
        "[|]drama",
    ),
    *("r.ng", "[^a-z]ring", "o{1,2}ld", "nothing like it"),
]


def write_export(export_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write an export as Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, extreme ids, skew on one movie and user, and malformed lines."""
    rng = random.Random(seed)
    movie_ids = [HOT_MOVIE_ID, MAX_ID, -5, *range(1, 358)]
    user_ids = [GUEST, COMPLETIST, GRUMBLER, MAX_ID, *range(100, 150)]

    def pick_movie() -> int:
        return rng.choices(
            [HOT_MOVIE_ID, rng.choice(movie_ids[:12]), rng.choice(movie_ids), 999_999],
            [30, 25, 44, 1],
        )[0]

    def pick_user() -> int:
        return GUEST if rng.random() < 0.35 else rng.choice(user_ids)

    def pick_rating(movie: int) -> float:
        return rng.choice(
            [5.0, 5.0, 4.5, 4.0]
            if movie == HOT_MOVIE_ID
            else [1.0, 2.5, 3.0, 4.0, 4.0, 5.0, 5.0, -1.0, 10.0]
        )

    def make_phrase() -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 4)))

    def add_nulls_and_duplicates(
        rows: list[tuple], non_null: tuple[int, ...] = ()
    ) -> list[tuple]:
        dirty_rows = [
            tuple(
                None if n not in non_null and rng.random() < 0.01 else v
                for n, v in enumerate(row)
            )
            for row in rows
        ]
        dirty_rows += rng.sample(dirty_rows, len(dirty_rows) // 10)
        return rng.sample(dirty_rows, len(dirty_rows))

    titles = [f"{make_phrase().title()} ({rng.randint(1960, 2020)})" for _ in movie_ids]
    titles[3 : 3 + len(EDGE_CASE_TITLES)] = EDGE_CASE_TITLES
    movies = [
        (id_, title, "|".join(rng.choices(GENRES, k=rng.randint(1, 3))))
        for id_, title in zip(movie_ids, titles)
    ]
    movies[200:320] = [
        (id_, "Red Storm (1999)", "Drama|Comedy") for id_ in movie_ids[200:320]
    ]
    movies += [
        (20, "Zed", None),
        (20, "Zed", ""),
        (21, None, "Drama"),
        (None, "No Id", "Drama"),
        (22, "zz", None),
    ]

    ratings = [
        (pick_user(), movie, pick_rating(movie), rng.randint(0, 900))
        for movie in (pick_movie() for _ in range(6000))
    ]
    ratings = (
        add_nulls_and_duplicates(ratings)
        + [(100, 1, invalid, 5) for invalid in (nan, inf, -inf)]
        + [(100, 777, nan, 1)]
    )
    ratings += [(COMPLETIST, movie, 3.0, 1) for movie in movie_ids[:-7]]
    ratings += [
        (200 + n, movie, 2.0, 950 + n)
        for n in range(12)
        for movie in rng.sample(movie_ids, n)
    ]
    ratings += [(300, 999_999, 5.0, ts) for ts in range(9)] + [
        (301, 5, 4.0, -(2**62)),
        (301, 5, 3.0, 2**52),
    ]

    events = [
        (
            rng.choice([pick_user(), 400 + n % 30]),
            pick_movie(),
            pick_rating(0),
            rng.randint(880, 999),
            n % 5,
        )
        for n in range(600)
    ]
    events += [
        (u, m, pick_rating(0), ts, rng.randrange(5))
        for u, m, _, ts, *_ in rng.sample(ratings + events, 400)
    ]
    events += [(COMPLETIST, movie, nan, None, 4) for movie in movie_ids[-7:]] + [
        (500, None, None, None, 9)
    ]

    reactions = (
        ["like"] * 10 + ["dislike"] * 6 + ["clear"] * 3 + ["reset", "LIKE", "hover"]
    )
    feedback = [
        (rng.choice(user_ids[:30]), pick_movie(), rng.choice(reactions))
        for _ in range(700)
    ]
    feedback += [(GRUMBLER, movie, "dislike") for movie in movie_ids[:250]]
    feedback += [(101, movie, "dislike") for movie in movie_ids[:60]]

    def make_request(request_id: int) -> tuple:
        genres = rng.choice(GENRE_FILTERS)
        years = rng.choice([(0, 9999), (0, 9999), (1990, 2000), (2000, 1990)])
        thresholds = rng.choice(
            [
                (0.0, 0),
                (0.0, 0),
                (-1.0, -5),
                (3.5, 0),
                (3.0, 9),
                (3.0, 10),
                (3.5, 200),
                (9.0, 0),
            ]
        )
        strategy = rng.choice(["weighted", "average", "votes", "blend", "Votes"])
        weights = rng.choice([(0.5, 0.35, 0.15), (0.0, 0.0, 0.0), (0.05, -0.1, 1.0)])
        selected_title = rng.choice(
            [
                None,
                "cold ring (1966)",
                "Red Storm (1999)",
                rng.choice(EDGE_CASE_TITLES),
                rng.choice(titles),
            ]
        )
        user_id = rng.choice([None, GRUMBLER, 101, pick_user(), pick_user()])
        return (
            request_id,
            user_id,
            genres,
            *years,
            *thresholds,
            strategy,
            *weights,
            rng.choice(SEARCH_QUERIES),
            selected_title,
        )

    scores = [nan, inf, *(quarter / 4 for quarter in range(-4, 20))]
    candidates = [
        (
            pick_user(),
            rng.choice(["wide", "trial", "Trial"]),
            pick_movie(),
            rng.choice(scores),
        )
        for _ in range(7000)
    ]
    candidates += [
        (100, "broken", None, 1.0),
        (100, "single", 3, 2.0),
        (900, "stranger", 3, 2.0),
    ]
    candidates += [(COMPLETIST, "flat", movie, 1.0) for movie in movie_ids[:30]]

    titles_without_year = [title.rpartition(" (")[0] for title in titles[::3]] + [
        "Ticked Title",
        "Early",
        "Cold Ring",
        "",
    ]
    years = [None, 1800, 1966, 1999, 2001]
    paths = ["", "/a.jpg", "/B.jpg", "/é.jpg"]
    posters = [
        (title, rng.choice(years), rng.randint(1, 3), rng.choice(paths))
        for title in titles_without_year * 4
    ]

    tags = [
        (
            pick_user(),
            pick_movie(),
            rng.choice(["", "\tA\\b", make_phrase(), make_phrase()]),
            1,
        )
        for _ in range(900)
    ]

    vectors = [
        [rng.gauss(0, 1) for _ in range(rng.choice([8] * 12 + [3]))] for _ in range(360)
    ]
    vectors += [
        None,
        [],
        [0.0] * 8,
        [nan] * 8,
        [inf, 1.0, 1.0],
        [None, 1.0, 1.0],
        [1.0],
        *[[1.0] * 8, [2.0] * 8] * 20,
    ]

    return {
        "movies": add_nulls_and_duplicates(movies[40:]) + movies[:40],
        "ratings": ratings,
        "movie_tags": add_nulls_and_duplicates(tags),
        "rating_events": add_nulls_and_duplicates(events, non_null=(4,)),
        "feedback_events": add_nulls_and_duplicates(
            [(n, *event) for n, event in enumerate(feedback)], non_null=(0,)
        ),
        "browse_requests": [make_request(n) for n in range(500)],
        "candidate_scores": add_nulls_and_duplicates(candidates, non_null=(0, 1)),
        "poster_results": add_nulls_and_duplicates(posters, non_null=(2,)),
        "poster_cache": [
            (30, "https://blank.example/?text=x"),
            (31, ""),
            (888_888, "https://img.example/gone.jpg"),
        ],
        "stop_words": [("the",), ("of",), ("on",)],
        "embeddings": list(enumerate(vectors, -4)),
        "text_lines": [
            (dataset, line) for dataset, lines in TEXT_LINES.items() for line in lines
        ],
        "dat_lines": [
            (dataset, line.encode("latin-1"))
            for dataset, lines in DAT_LINES.items()
            for line in lines
        ],
    }
