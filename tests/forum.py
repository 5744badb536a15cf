"""A small synthetic forum dataset with as much skew and dirty data as the input tables allow."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from threadlens import schema
from threadlens.queries.inputs import TABLE_SCHEMAS

# Column order of the synthetic CSV exports.
EXPORT_FIELDS = "created_utc,ups,subreddit_id,link_id,name,subreddit,id,author,body,parent_id".split(
    ","
)

N_COMMENTS = 300
EMBEDDING_DIM = 4
# A three-day window spanning the start of daylight saving time in New York.
START, SPAN = 1_709_942_400, 3 * 86_400

# Edge-case fragments used to generate the texts.
WORDS = ["good", "bad", "cat", "runs", "the", "not", "never", "été", "don't"]
FRAGMENTS = [
    *WORDS,
    *(word.upper() for word in WORDS),
    *(
        "Good,",
        "(bad)",
        "...",
        "R&D;",
        "&amp;",
        "ǅem",
        "Ⅷ",
        "😀",
        "石",
        "c.a.t",
        "$5/10%",
        "?!",
    ),
    *(
        "http://a.example/deleted",
        "(https://b.example)",
        "http",
        "HTTP://C",
        '"q"',
        "\\",
        "NA",
    ),
]
SEPARATORS = [" "] * 8 + [
    "",
    "  ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\xa0",
    "\x1f",
    "\x85",
    " ",
    "​",
]
AUTHORS = [f"user{n}" for n in range(25)] + ["USER1", "", "undeleted", "𝐀", "￮"]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_table(path: Path, rows: list[dict], column_types: schema.ColumnTypes) -> None:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_forum(folder: Path, seed: int = 0) -> None:
    for name, rows in generate_forum_tables(seed).items():
        write_table(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


def generate_forum_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    comments = _generate_comments(rng)
    # A third of all rows are duplicates of a single comment.
    export_rows = (
        comments + rng.sample(comments, 10) + [comments[1]] * (N_COMMENTS // 2)
    )
    rng.shuffle(export_rows)
    shared_vector = _random_vector(rng)
    vectors = [
        {
            "name": name,
            "embedding": rng.choice(
                [None, shared_vector, shared_vector, *[_random_vector(rng)] * 4]
            ),
        }
        for name in [row["name"] for row in comments[20:]] + ["unknown1", "unknown2"]
    ]
    centroids = [
        _random_vector(rng),
        shared_vector,
        shared_vector,
        _random_vector(rng),
        [99.0] * EMBEDDING_DIM,
    ]
    return {
        "forum_comments": export_rows,
        "comment_feed": _generate_feed(rng, comments),
        "comment_files": _generate_csv_files(rng, comments),
        "comment_vectors": vectors + vectors[:15],
        "start_centroids": [
            {"cluster_id": 12 - 3 * n, "centroid": point}
            for n, point in enumerate(centroids)
        ],
        "word_vectors": [
            {"word": word, "embedding": _random_vector(rng)} for word in WORDS[:-2]
        ],
        "sentiment_lexicon": [
            {"word": word, "polarity": rng.uniform(-1, 1), "subjectivity": rng.random()}
            for word in ("good", "good", "bad", "été", "never")
        ],
        "tag_lexicon": [
            {"word": word, "tag": tag}
            for word, tag in {
                "good": "JJ",
                "cat": "NN",
                "runs": "VBZ",
                "the": "DT",
            }.items()
        ],
        "stop_words": [
            {"word": word} for word in ("the", "the", "not", "don't", "été")
        ],
        "documents": [
            {"doc_id": n, "text": random_edge_case_text(rng, 300)} for n in range(30)
        ],
    }


def random_edge_case_text(rng: random.Random, max_words: int = 12) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, "", " \t", "[deleted]", " [deleted]"])
    n_words = rng.randint(1, max_words)
    return "".join(
        rng.choice(FRAGMENTS) + rng.choice(SEPARATORS) for _ in range(n_words)
    )


def format_csv_line(fields: list, always_quote: bool = False) -> str:
    def format_field(field) -> str:
        text = "" if field is None else str(field)
        needs_quotes = always_quote or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, fields)) + "\n"


def _random_vector(rng: random.Random) -> list[float]:
    return [rng.randint(-8, 8) / 8 for _ in range(EMBEDDING_DIM)]


def _generate_comments(rng: random.Random) -> list[dict]:
    """Generate skewed comments: one author, thread and parent each cover about a third of rows."""
    rows = []
    for n in range(N_COMMENTS):
        thread = "post0" if rng.random() < 1 / 3 else f"post{rng.randrange(12)}"
        if n == 0:
            parent = thread
        elif n < 40:
            # A deep reply chain that crosses threads and has out-of-order timestamps.
            parent = f"c{n - 1}"
        else:
            earlier_comment = f"c{rng.randrange(n)}"
            parent = rng.choices(
                ["c1", earlier_comment, thread, f"gone{n % 3}"], [4, 4, 2, 1]
            )[0]
        special_author = rng.choices(
            [schema.DELETED_AUTHOR, schema.MODERATOR_AUTHOR, None], [8, 1, 3]
        )[0]
        rows.append(
            {
                "name": f"c{n}",
                "id": f' "{n}",\n' if n % 50 == 0 else str(n),
                "parent_id": parent,
                "link_id": thread,
                "subreddit_id": "s1",
                "subreddit": rng.choice(["forum", None, "null"]),
                "author": special_author if rng.random() < 0.5 else rng.choice(AUTHORS),
                "created_utc": START
                + rng.choice([0, rng.randrange(SPAN), rng.randrange(SPAN)]),
                "ups": rng.choice([None, 0.0, 1.0, 2.0, float(rng.randint(-9, 60))]),
                "body": random_edge_case_text(rng),
            }
        )
    return rows


def _generate_feed(rng: random.Random, comments: list[dict]) -> list[dict]:
    fetches = []
    for n in range(120):
        row = dict(comments[7] if n % 3 == 0 else rng.choice(comments))
        row |= rng.choice(
            [
                {},
                {"ups": None},
                {"ups": 77.0, "body": random_edge_case_text(rng)},
                {"name": f"new{n}", "id": f"new{n}", "author": "newcomer", "ups": None},
                {
                    "name": "gone0",
                    "id": "gone0",
                    "parent_id": "c3",
                    "link_id": "post99",
                },
                {"parent_id": row["name"]},
                {rng.choice(list(schema.COMMENTS)): None},
            ]
        )
        fetches.append(
            {"fetch_id": 37 * n % 120, "fetched_at": rng.randrange(9), **row}
        )
    fetches.append({"fetch_id": 500, "fetched_at": 0, **dict.fromkeys(schema.COMMENTS)})
    fetches.append(fetches[-1] | {"fetch_id": 501, "id": "bare"})
    return fetches + fetches[:10]


def _generate_csv_files(rng: random.Random, comments: list[dict]) -> list[dict]:
    header = format_csv_line(list(EXPORT_FIELDS))
    # Field overrides that deliberately corrupt records.
    corruptions = [
        *({"ups": value} for value in ("NaN", "1e999", "3d", " 3", "+.5e1", 88.0)),
        *({"created_utc": value} for value in ("1.0", "soon", None, "9" * 20)),
        {"name": None},
    ]
    csv_texts = []
    for start in range(0, 200, 50):
        rows = comments[start : start + 55] + [
            rng.choice(comments) | override for override in corruptions
        ]
        records = [[row[field] for field in EXPORT_FIELDS] for row in rows]
        records += [records[0][:9], [*records[1], None], [*records[2], "extra"]]
        rng.shuffle(records)
        csv_texts.append(
            header
            + "".join(format_csv_line(fields, rng.random() < 0.2) for fields in records)
        )
    csv_texts += [csv_texts[0].removesuffix("\n"), header, header.strip()]
    return [
        {"file_id": n - 1, "file_name": "../same name", "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
