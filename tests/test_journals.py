"""Tests for journal compaction, configured to merge two delivery folders at a time."""

from collections import Counter
from collections.abc import Iterator

import pytest

from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.session import default_settings
from tallyhouse.warehouse.journals import MERGED_FOLDERS_SETTING, Journal
from tests.rows import list_partition_files, listed, transactions, make_transaction


@pytest.fixture
def journal(spark, warehouse) -> Iterator[Journal]:
    schema_ddl = TRANSACTIONS.schema.toDDL()
    with default_settings(spark, {MERGED_FOLDERS_SETTING: "2"}):
        yield warehouse.journal("live_metrics_payments", "transaction_dt", schema_ddl)


def test_compaction_limits_folder_count_and_skips_inactive_partitions(journal):
    journal.add(transactions(make_transaction("quiet", "2022-09-01")), "quiet")
    partition_files_before = list_partition_files(journal, "2022-09-01")
    for delivery_id in "abcdef":
        journal.merge_before(delivery_id)
        journal.add(
            transactions(make_transaction(delivery_id, "2022-10-01")), delivery_id
        )
    assert listed(journal.read(), "operation_id") == [*"abcdef", "quiet"]
    assert sorted(Counter(listed(journal.read(), "delivery")).values()) == [1, 1, 1, 4]
    assert list_partition_files(journal, "2022-09-01") == partition_files_before


@pytest.mark.parametrize("dropped", [0, 1, 2])
def test_interrupted_compaction_completes_on_retry(journal, monkeypatch, dropped):
    original_drop = journal._drop

    def fail_after_partial_drop(folders) -> None:
        original_drop(folders[:dropped])
        raise OSError("power cut")

    for delivery_id in "abc":
        journal.add(
            transactions(make_transaction(delivery_id, "2022-10-01")), delivery_id
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(journal, "_drop", fail_after_partial_drop)
        journal.merge_before("c")

    journal.merge_before("c")
    journal.add(transactions(make_transaction("c again", "2022-10-01")), "c")

    assert listed(journal.read(), "operation_id") == ["a", "b", "c again"]
    assert len(journal.folders()) == 2
