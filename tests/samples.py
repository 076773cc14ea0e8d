"""Small test datasets. All names, texts and documents are synthetic, including the deliberately corrupted ones."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from undertone.functions.dictionaries import Dictionaries
from undertone.sources import layouts

NAN, INF = float("nan"), float("inf")

DICTIONARIES = Dictionaries(
    lexicon={
        **{
            "good": 1.9,
            "great": 3.1,
            "okay": 0.9,
            "nice": 1.8,
            "smart": 1.7,
            "handsome": 2.2,
            "funny": 1.9,
        },
        **{
            "excellent": 2.7,
            "love": 3.2,
            "honest": 2.3,
            "best": 3.2,
            "greatly": 1.0,
            "well-made": 1.7,
            "génial": 2.0,
        },
        **{
            "bad": -2.5,
            "horrible": -2.5,
            "sux": -1.5,
            "doubt": -1.5,
            "worthless": -1.9,
            "no": -1.2,
            "plain": 0.0,
        },
    },
    emoticons={
        ":)": 2.0,
        ":D": 2.3,
        ":(": -1.9,
        "(!?)": 0.5,
        "\\o/": 2.2,
        "nice": 0.4,
        "( ._. )": -1.0,
        "🙂": 1.5,
    },
    modifiers={
        **dict.fromkeys(
            ["very", "really", "so", "extremely", "uber", "friggin", "greatly"], 1
        ),
        **dict.fromkeys(["kinda", "slightly", "kind of"], -1),
    },
    slang={
        "imho": ["in", "my", "honest", "opinion"],
        "bt": ["but"],
        "gr8": ["great!"],
        "nvg": ["not", "-", "VERY", "good"],
        "&": ["and"],
        "um": [],
    },
    negators=frozenset({"not", "never", "nor", "without", "no"}),
)
LEXICON_PATCH = {"rickety": -1.8, "good": -0.4, "very": 0.0, "bad": -2.5}

LAYOUTS = (
    layouts.REVIEWS,
    layouts.PRODUCTS,
    layouts.REVIEW_DOCS,
    layouts.PRODUCT_DOCS,
    layouts.REVIEW_FEED,
    layouts.PRODUCT_FEED,
    layouts.DICTIONARY_LINES,
    layouts.LONG_TEXTS,
)

WORDS = [
    *DICTIONARIES.lexicon,
    *DICTIONARIES.emoticons,
    *DICTIONARIES.modifiers,
    *DICTIONARIES.slang,
    *sorted(DICTIONARIES.negators),
    *"the lid battery cable is was and and and but but this rickety sturdy".split(),
    *"isn't it's cannot CANNOT cannotn't n't isn’t 𝒜n't écannot".split(),
    *"3.50 7:40 Mr. e.g. vs. EMOTICON2 emoticon3 電池 ǅ".split(),
]
SEPARATORS = [
    *[" "] * 14,
    *[
        ". ",
        "! ",
        "?? ",
        ", ",
        "... ",
        ".",
        "  ",
        "\n",
        ".\t",
        '." ',
        " . ",
        "-",
        "\x1f",
        "\xa0",
        "\x0b",
    ],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    " \t\x1f\n",
    "\xa0",
    "null",
    ", ; -",
    ". . . good. . bad",
    'O\'Brien said "good"\r\n\\ 🙂',
    "go\x1fod im\x1fho",
    "GREAT BOOK!!!!!",
    "good, worthless!!!",
    "http://shop.test/a b",
    "lovely.stuff\n",
    "lovely.stuff\n\n",
    "Shop.test",
    "very good and " * 400,
]
EDGE_CASE_DOCUMENTS = [
    *["", "{}", " { } ", "[]", "null", '"text"'],
    *['{"asin": "HOT", "summary": "go', '{"asin": "HOT"} x', "{},1]"],
]

HOT_PRODUCT = "HOT"
PRODUCT_IDS = [
    HOT_PRODUCT,
    "007",
    "é",
    "🙂",
    "\uffee",
    *(f"P{i:02}" for i in range(25)),
]
EPOCH = datetime(1970, 1, 1)
FEED_START = datetime(2025, 1, 1)


def make_dictionary_files() -> dict[str, list[str]]:
    """Return the lines of each dictionary and the lexicon patch, including malformed and overridden entries."""
    return {
        "lexicon": [
            *["good\t-4", "", "lid 2", "lid\tNaN", "lid\t1e999", "lid\t1f", "\t1"],
            *(
                f"{word}\t {valence} \t0.5"
                for word, valence in DICTIONARIES.lexicon.items()
            ),
        ],
        "emoticons": [
            f"{token}\t{valence}" for token, valence in DICTIONARIES.emoticons.items()
        ],
        "modifiers": [
            "rather",
            *(
                f"{word}\t{'+' if direction > 0 else '~'}"
                for word, direction in DICTIONARIES.modifiers.items()
            ),
        ],
        "slang": [
            "zz;",
            *(
                f"{token}; {' '.join(words)};old"
                for token, words in DICTIONARIES.slang.items()
            ),
        ],
        "negators": ["not", *sorted(DICTIONARIES.negators)],
        "lexicon_patch": [
            f"{word}\t{valence}" for word, valence in LEXICON_PATCH.items()
        ],
    }


def write_rows(path: Path, table_spec: layouts.TableSpec, rows: list[dict]) -> None:
    """Write rows to a Parquet file, filling missing columns with nulls."""
    arrow_types = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}
    schema = pa.schema(
        {
            name: pa.type_for_alias(arrow_types.get(dtype, dtype))
            for name, dtype in table_spec.columns.items()
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a directory. Omitted tables are empty, except for the dictionaries."""
    lines = [
        (name, line)
        for name, content in make_dictionary_files().items()
        for line in content
    ]
    dictionary_rows = [
        {"line_no": line_no, "file_name": name, "line_text": line}
        for line_no, (name, line) in enumerate(lines, 1)
    ]
    tables = {layouts.DICTIONARY_LINES.name: dictionary_rows[::-1], **tables}
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_spec in LAYOUTS:
        write_rows(
            data_dir / f"{table_spec.name}.parquet",
            table_spec,
            tables.get(table_spec.name, []),
        )
    return str(data_dir)


def make_review(review_id: int, text: str | None = "good", **columns) -> dict:
    return {
        "id": review_id,
        "reviewtext": text,
        "title": "the lid",
        "asin": "A",
        "overall": 5.0,
        **columns,
    }


def make_feed_message(feed_no: int, text: str | None = "good", **columns) -> dict:
    review_time = int(FEED_START.replace(tzinfo=timezone.utc).timestamp())
    return {
        **make_review(feed_no, text),
        "feed_no": feed_no,
        "received_at": FEED_START,
        "reviewtime": review_time,
        **columns,
    }


def make_collection(docs: list[dict | str]) -> list[dict]:
    """Build document rows with ascending IDs. Dicts are serialized to JSON; strings are used as is."""
    texts = (doc if isinstance(doc, str) else json.dumps(doc) for doc in docs)
    return [{"oid": f"{i:024x}", "doc": text} for i, text in enumerate(texts)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "reviews": [
            _random_review(rng, review_id)
            for review_id in [-5, 2**40, *range(0, 1200, 3)]
        ],
        "products": [
            _random_product(rng, asin) for asin in [*PRODUCT_IDS, "UNREVIEWED", ""]
        ],
        "review_docs": make_collection(
            [*(_random_review_document(rng) for _ in range(300)), *EDGE_CASE_DOCUMENTS]
        ),
        "product_docs": make_collection(
            [*(_random_product_document(rng) for _ in range(60)), *EDGE_CASE_DOCUMENTS]
        ),
        "review_feed": _random_feed(
            rng, [_random_review_message(rng) for _ in range(400)]
        ),
        "product_feed": _random_feed(
            rng, [_random_product(rng, _random_asin(rng)) for _ in range(80)]
        ),
        "documents": [
            {"doc_id": doc_id, "text": _random_text(rng, 300)} for doc_id in range(60)
        ],
    }


def _random_text(rng: random.Random, max_words: int) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TEXTS)
    words = rng.choices(WORDS, k=rng.randint(1, max_words))
    cased_words = (
        rng.choice([word] * 6 + [word.upper(), word.title()]) for word in words
    )
    return "".join(cased_word + rng.choice(SEPARATORS) for cased_word in cased_words)


def _random_asin(rng: random.Random) -> str | None:
    unmatched_asins = [None, "hot", "HOT ", "", "7", "NEW1", "NEW2", "NEW3", "X" * 21]
    return rng.choice(
        [
            HOT_PRODUCT,
            HOT_PRODUCT,
            *rng.choices(PRODUCT_IDS, k=3),
            rng.choice(unmatched_asins),
        ]
    )


def _random_review(rng: random.Random, review_id: int | None) -> dict:
    return {
        "id": review_id,
        "reviewername": rng.choice([None, "", "null", " Ann O'Nym ", "🙂" * 50]),
        "reviewtext": _random_text(rng, 40),
        "title": _random_text(rng, 5),
        "reviewtime": rng.choice(
            [
                None,
                0,
                -1,
                2**31 - 1,
                *rng.sample(range(1_600_000_000, 1_620_000_000), 12),
            ]
        ),
        "asin": _random_asin(rng),
        "overall": rng.choice(
            [*[1.0, 2.0, 3.0, 4.0, 5.0] * 3, 4.75, 1.5, None, 0.0, -1.0, 10.0, NAN, INF]
        ),
        "polarity": rng.choice([None, None, 0.5, NAN]),
    }


def _random_product(rng: random.Random, asin: str | None) -> dict:
    return {
        "id": asin,
        "title": rng.choice([None, "Kettle", f"Radio {rng.randint(1, 99)}"]),
        "description": rng.choice([None, "", "null", "It boils."]),
        "polarityavg": rng.choice([None, rng.random()]),
    }


def _random_review_message(rng: random.Random) -> dict:
    review = _random_review(
        rng, rng.choice([None, 3, *rng.sample(range(1100, 1400), 8)])
    )
    return {
        **review,
        "reviewername": rng.choice([*[review["reviewername"]] * 9, "n" * 50 + " "]),
    }


def _random_feed(rng: random.Random, payloads: list[dict]) -> list[dict]:
    week_seconds = 7 * 86_400
    rows = []
    for i, payload in enumerate(payloads):
        received_at = FEED_START + timedelta(days=10 * i / len(payloads) + rng.random())
        received_at = received_at.replace(microsecond=rng.choice([0, 0, 1]))
        delay_seconds = rng.choice(
            [
                0,
                60,
                86_400,
                week_seconds,
                -week_seconds,
                week_seconds + 1,
                -week_seconds - 1,
            ]
        )
        review_time = rng.choice(
            [
                None,
                *[
                    int(received_at.replace(tzinfo=timezone.utc).timestamp())
                    - delay_seconds
                ]
                * 12,
            ]
        )
        rows.append(
            {
                **payload,
                "feed_no": 5 * i - 20,
                "received_at": received_at,
                "reviewtime": review_time,
            }
        )
    rows += rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _corrupt_fields(rng: random.Random, fields: dict) -> str:
    """Serialize fields to JSON, randomly dropping some and giving others values of the wrong type."""
    invalid_values = [None, 5, "5.0", True, [], {"asin": "P01", "score": 1}]
    corrupted_doc = {
        name: rng.choice(invalid_values) if rng.random() < 0.05 else value
        for name, value in fields.items()
    }
    corrupted_doc = {
        name: value for name, value in corrupted_doc.items() if rng.random() > 0.04
    }
    return json.dumps(corrupted_doc, ensure_ascii=rng.random() < 0.5)


def _random_review_document(rng: random.Random) -> str:
    dates = [
        "03 7, 2019",
        "3 07, 2020",
        "02 29, 2020",
        "02 29, 2019",
        "13 1, 2019",
        "1 1, 2040",
    ]
    dates += ["01 1, 1970", "1 1, 1900", "2009", "a, b", "x,\t-12 "]
    extra_fields = [
        {},
        {},
        {"score": 0.25},
        {"score": None},
        {"Summary": "bad", "a.b": [1, {"é": None}], "": 1e-7},
    ]
    fields = {
        "asin": _random_asin(rng),
        "reviewerID": rng.choice(
            ["BUSY", "", *(f"U{rng.randint(1, 40)}" for _ in range(2))]
        ),
        "reviewerName": rng.choice(["Ann", "Bo", "🙂" * 50, "n" * 51]),
        "summary": _random_text(rng, 5),
        "reviewText": _random_text(rng, 40),
        "overall": rng.choice([1, 2.0, 3, 4.75, 5.0, 5, -0.5, 10]),
        "helpful": rng.choice([[0, 0], [3, 4], [-1, 2], ["7", 9]]),
        "reviewTime": rng.choice(dates),
    }
    return _corrupt_fields(rng, {**fields, **rng.choice(extra_fields)})


def _random_product_document(rng: random.Random) -> str:
    category_paths = [
        ["Home"],
        ["Home", "Kettles"],
        ["Home", "Pans", "Big"],
        ["Home > Pans"],
    ]
    category_paths += [[], ["Home", 1], ["Toys", None], "Toys"]
    related_ids = [*PRODUCT_IDS, "GHOST", 7, None]
    unreviewed_ids = [f"D{i}" for i in range(12)]
    fields = {
        "asin": rng.choice(
            [_random_asin(rng), rng.choice(unreviewed_ids), rng.choice(PRODUCT_IDS)]
        ),
        "title": f"Kettle {rng.randint(1, 99)}",
        "description": "It boils.",
        "brand": rng.choice(["Acme", " ACME ", "Zenit", "\tZenit", " ", ""]),
        "categories": rng.choices(category_paths, k=3),
        "related": {
            "also_bought": rng.choices(
                [*related_ids, *unreviewed_ids * 2], k=rng.randint(0, 4)
            ),
            "variants": rng.choices(related_ids, k=rng.randint(0, 1)),
        },
    }
    return _corrupt_fields(
        rng, {**fields, **rng.choice([{}, {"score_average": {"old": 1}}])}
    )
