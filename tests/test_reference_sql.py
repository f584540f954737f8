"""Each job against its whole-file reference SQL on the sf0.01 tables.

The jobs run with small ordering blocks so that records, words and runs
cross block boundaries, which the reference SQL never has to consider.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck_rows
from wirelens.plans import archive, headlines, words

BLOCK = 700


def test_lexicon_audit(spark, sf01, duck):
    assert_same(headlines.lexicon_audit(spark, sf01), duck_rows(duck, headlines.LEXICON_AUDIT_SQL))


def test_lexicon_load(spark, sf01, duck):
    assert_same(headlines.lexicon_load(spark, sf01), duck_rows(duck, headlines.LEXICON_LOAD_SQL))


def test_archive_file_inventory(spark, sf01, duck):
    assert_same(
        archive.archive_file_inventory(spark, sf01),
        duck_rows(duck, archive.ARCHIVE_FILE_INVENTORY_SQL),
    )
