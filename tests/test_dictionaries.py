import logging

import pytest

from tests import samples
from undertone.sources import dictionaries as loader
from undertone.sources.dictionaries import load_dictionaries
from undertone.sources.layouts import DICTIONARY_LINES
from undertone.sources.stores import FolderStore


def test_load_keeps_last_duplicate_and_logs_malformed_lines(
    spark, dictionary_paths, caplog
):
    with caplog.at_level(logging.WARNING):
        assert load_dictionaries(spark, **dictionary_paths) == samples.DICTIONARIES
    assert "Skipped malformed line 3 of the lexicon dictionary" in caplog.messages
    assert "Skipped malformed line 1 of the slang dictionary" in caplog.messages


def test_load_handles_crlf_bom_and_empty_file(spark, dictionary_paths, tmp_path):
    (tmp_path / "negators").write_bytes('\ufeffnot\r\n"no\\ \r\n'.encode())
    (tmp_path / "slang").write_bytes(b"")
    paths = {
        **dictionary_paths,
        "negators": tmp_path / "negators",
        "slang": tmp_path / "slang",
    }
    loaded = load_dictionaries(spark, **paths)
    assert (loaded.negators, loaded.slang) == ({"not", '"no\\ '}, {})


def test_load_raises_on_missing_file(spark, dictionary_paths, tmp_path):
    with pytest.raises(FileNotFoundError, match="slang"):
        load_dictionaries(
            spark, **{**dictionary_paths, "slang": tmp_path / "nowhere.txt"}
        )


def test_from_lines_requires_all_five_dictionaries(spark, awkward_dir):
    lines_df = FolderStore(spark, awkward_dir).read(DICTIONARY_LINES)
    with pytest.raises(FileNotFoundError, match="negators"):
        loader.from_lines(lines_df.filter("file_name != 'negators'"))


def test_patch_uses_lexicon_format_and_is_optional(spark, awkward_dir):
    lines_df = FolderStore(spark, awkward_dir).read(DICTIONARY_LINES)
    assert loader.patch_from_lines(lines_df) == samples.LEXICON_PATCH
    assert (
        loader.patch_from_lines(lines_df.filter("file_name != 'lexicon_patch'")) == {}
    )


def test_rejects_oversized_dictionaries(spark, dictionary_paths, monkeypatch):
    monkeypatch.setattr(loader, "MAX_LINES", 10)
    with pytest.raises(ValueError, match="more than 10 lines"):
        load_dictionaries(spark, **dictionary_paths)
    loader.validate_lines(loader.read_lines(spark, dictionary_paths))
    monkeypatch.setattr(loader, "MAX_FILE_BYTES", 10)
    with pytest.raises(ValueError, match="more than 10 bytes"):
        loader.read_lines(spark, dictionary_paths)
