"""Test that the documentation and examples stay in sync with the code."""

import re
from pathlib import Path

from undertone.queries.index import all_queries
from undertone.sources.dictionaries import FILE_NAMES, find_malformed_lines, read_lines

REPO_ROOT = Path(__file__).resolve().parent.parent


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|",
        (REPO_ROOT / "docs" / "queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert documented_queries == list(all_queries())


def test_example_dictionaries_are_well_formed(spark):
    paths = {
        name: REPO_ROOT / "examples" / "dictionaries" / f"{name}.txt"
        for name in FILE_NAMES
    }
    assert find_malformed_lines(read_lines(spark, paths)).isEmpty()
