"""Read and validate the scorer's dictionary files.

=========  ===========================================
lexicon    token, tab, valence
emoticons  token, tab, valence
modifiers  token, tab, "+" (booster) or "-" (dampener)
slang      token, semicolon, expansion
negators   token
=========  ===========================================

Files have no header and extra fields are ignored. For duplicate tokens, the last entry is used.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    isnotnull,
    max_by,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from undertone.functions.dictionaries import Dictionaries
from undertone.functions.measures import is_finite
from undertone.functions.valence import DEFAULT_WEIGHTS
from undertone.plans.unions import union_with_labels
from undertone.sources.files import HadoopFolder

log = logging.getLogger(__name__)

FILE_NAMES = ("lexicon", "emoticons", "modifiers", "slang", "negators")
PATCH_NAME = "lexicon_patch"

# Dictionaries are embedded in the query plan sent to executors, so their size is checked on load.
MAX_LINES = 500_000
# Limit file size because each file is read as a single record to assign line numbers.
MAX_FILE_BYTES = 64 << 20

# Matches a leading byte order mark or a trailing line break.
_BOM_OR_EOL_PATTERN = r"\A\ufeff|(?:\r\n?|\n)\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read text files, keyed by dictionary name, into ``line_no`` (1-based), ``file_name`` and ``line_text``.

    Raises:
        FileNotFoundError: If a file is missing (checked eagerly).
        ValueError: If a file is larger than ``MAX_FILE_BYTES`` (checked eagerly).
    """
    dfs_by_name = {}
    for name, path in paths.items():
        if not HadoopFolder(spark, path).exists():
            raise FileNotFoundError(f"The {name} dictionary is missing: {path}")
        if HadoopFolder(spark, path).n_bytes() > MAX_FILE_BYTES:
            raise ValueError(
                f"The {name} dictionary has more than {MAX_FILE_BYTES:,} bytes: {path}"
            )
        # An empty file yields one empty line, which distinguishes an empty dictionary from a missing one.
        content = concat_ws(
            "\n",
            sort_array(collect_list(regexp_replace("value", _BOM_OR_EOL_PATTERN, ""))),
        )
        file_df = spark.read.text(str(path), wholetext=True).agg(
            split(content, r"\r\n?|\n").alias("lines")
        )
        numbered_df = file_df.select(posexplode("lines").alias("pos", "line_text"))
        dfs_by_name[name] = numbered_df.selectExpr(
            "CAST(pos + 1 AS bigint) AS line_no", "line_text"
        )
    return union_with_labels("file_name", dfs_by_name)


def parse_lines(lines_df: DataFrame, names: Sequence[str] = FILE_NAMES) -> DataFrame:
    """Parse the named dictionaries' lines, adding ``token``, ``weight``, ``expansion`` and ``well_formed``."""
    parsed_df = lines_df.filter(col("file_name").isin(*names))
    for columns in _parsing_steps():
        parsed_df = parsed_df.withColumns(columns)
    return parsed_df


def get_latest_entries(lines_df: DataFrame) -> DataFrame:
    """Deduplicate entries by dictionary and token, keeping the last well-formed line."""
    latest_entry = max_by(struct("weight", "expansion", "line_no"), "line_no")
    latest_df = (
        parse_lines(lines_df)
        .filter("well_formed")
        .groupBy("file_name", "token")
        .agg(latest_entry.alias("entry"))
    )
    return latest_df.select("file_name", "token", "entry.*")


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines that are skipped during loading."""
    return (
        parse_lines(lines_df)
        .filter("NOT well_formed")
        .select("file_name", "line_no", "line_text")
    )


def validate_lines(lines_df: DataFrame) -> None:
    """Warns of malformed lines, and fails if a dictionary is missing. The files may have any size."""
    malformed_line_no = when(~col("well_formed"), col("line_no"))
    file_stats = (
        parse_lines(lines_df)
        .groupBy("file_name")
        .agg(count(malformed_line_no), F.min(malformed_line_no))
        .collect()
    )
    _require_dictionaries(FILE_NAMES, (row.file_name for row in file_stats))
    for name, n_malformed, first_line_no in sorted(file_stats):
        if n_malformed:
            log.warning(
                "Skipped %d malformed lines of the %s dictionary, first line %d",
                n_malformed,
                name,
                first_line_no,
            )


def from_lines(lines_df: DataFrame, log_level: int = logging.INFO) -> Dictionaries:
    """Build the dictionaries from a DataFrame of lines, logging malformed lines at ``log_level``."""
    entries = _load_entries(lines_df, FILE_NAMES, log_level)
    return Dictionaries(
        lexicon=entries["lexicon"],
        emoticons=entries["emoticons"],
        modifiers={
            token: 1 if weight > 0 else -1
            for token, weight in entries["modifiers"].items()
        },
        slang=entries["slang"],
        negators=frozenset(entries["negators"]),
    )


def patch_from_lines(lines_df: DataFrame) -> dict[str, float]:
    """Load the proposed lexicon patch from a DataFrame of lines."""
    return _load_entries(lines_df, [PATCH_NAME], logging.INFO)[PATCH_NAME]


def load_dictionaries(
    spark: SparkSession,
    *,
    lexicon: str,
    emoticons: str,
    modifiers: str,
    slang: str,
    negators: str,
) -> Dictionaries:
    """Load the five dictionaries from text files.

    Raises:
        FileNotFoundError: If a file is missing.
        ValueError: If the files contain more than ``MAX_LINES`` lines in total.
    """
    paths = dict(zip(FILE_NAMES, (lexicon, emoticons, modifiers, slang, negators)))
    return from_lines(read_lines(spark, paths), logging.WARNING)


def write_lexicon(lexicon_df: DataFrame, path: str) -> None:
    """Write ``word`` and ``valence`` to a new folder of text files that can be loaded as a lexicon."""
    lexicon_df.select(
        concat_ws("\t", "word", col("valence").cast("string"))
    ).write.text(str(path))


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Return the parsing expressions as sequential projections, so each is evaluated once per line."""
    file_name = col("file_name")
    line = col("line_text")
    value = col("value")
    fields = when(file_name == "negators", array(line)).when(
        file_name == "slang", split(line, ";", 3)
    )
    numeric_value = value.try_cast("double")
    modifier_step = DEFAULT_WEIGHTS.modifier_step
    is_valence = (
        file_name.isin("lexicon", "emoticons", PATCH_NAME)
        & value.rlike(_DECIMAL_PATTERN)
        & is_finite(numeric_value)
    )
    is_modifier = (file_name == "modifiers") & (value != "")
    has_value = (file_name == "negators") | isnotnull("weight") | isnotnull("expansion")
    return [
        {"fields": fields.otherwise(split(line, "\t", 3))},
        {"token": get("fields", 0), "value": get("fields", 1)},
        {
            "weight": when(is_valence, numeric_value).when(
                is_modifier, when(value == "+", modifier_step).otherwise(-modifier_step)
            ),
            "expansion": when(
                (file_name == "slang") & (value != ""),
                array_remove(split(value, " "), ""),
            ),
        },
        {"well_formed": (col("token") != "") & has_value},
    ]


def _require_dictionaries(names: Sequence[str], available_names: Iterable[str]) -> None:
    if missing := set(names).intersection(FILE_NAMES).difference(available_names):
        raise FileNotFoundError(f"Missing dictionaries: {', '.join(sorted(missing))}")


def _load_entries(
    lines_df: DataFrame, names: Sequence[str], log_level: int
) -> dict[str, dict]:
    line_struct = struct(
        "line_no", "file_name", "token", "weight", "expansion", "well_formed"
    )
    limited_df = parse_lines(lines_df, names).coalesce(1).limit(MAX_LINES + 1)
    rows = json.loads(
        limited_df.agg(to_json(collect_list(line_struct))).collect()[0][0]
    )
    if len(rows) > MAX_LINES:
        raise ValueError(f"The dictionaries have more than {MAX_LINES:,} lines")
    _require_dictionaries(names, (row["file_name"] for row in rows))
    entries: dict[str, dict] = {name: {} for name in names}
    for row in sorted(rows, key=itemgetter("line_no")):
        if row["well_formed"]:
            entries[row["file_name"]][row["token"]] = row.get(
                "expansion" if row["file_name"] == "slang" else "weight"
            )
        else:
            log.log(
                log_level,
                "Skipped malformed line %(line_no)d of the %(file_name)s dictionary",
                row,
            )
    return entries
