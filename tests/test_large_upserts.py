"""Table reads and updates must not load all keys or all rows into a single task."""

from unittest.mock import patch

from quizmill.sources import lookups
from quizmill.sources.tables import Table
from tests.support import assert_same_rows, collect_exchanges


def rows(spark, start, stop, value):
    return spark.range(start, stop).selectExpr("id", f"'{value}' AS value")


def test_large_upsert_key_sets_are_not_broadcast(spark, bank_dir, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 20)
    table = Table(spark, bank_dir, ["id"])
    table.upsert(rows(spark, 0, 100, "first"))
    table.upsert(rows(spark, 90, 200, "second"))
    assert [
        count for _, count in collect_exchanges(table.read(), "BroadcastExchange")
    ] == [10]
    assert_same_rows(table.read(), enumerate(["first"] * 90 + ["second"] * 110))

    table.upsert(rows(spark, 50, 150, "third"))
    table.delete(spark.range(199, 200))
    assert collect_exchanges(table.read(), "BroadcastExchange") == []
    assert_same_rows(
        table.read(), enumerate(["first"] * 50 + ["third"] * 100 + ["second"] * 49)
    )
    assert table.deleted().collect() == [(199,)]


def test_small_update_shuffles_only_changed_rows(spark, bank_dir):
    table = Table(spark, bank_dir, ["id"])
    table.append(rows(spark, 0, 100, "first").selectExpr("*", "string(id) AS text"))
    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        table.update(rows(spark, 0, 2, "second"))
    assert [
        n
        for columns, n in collect_exchanges(write_spy.call_args.args[2])
        if "text" in columns
    ] == [2]
    expected = [(n, "second" if n < 2 else "first", str(n)) for n in range(100)]
    assert_same_rows(table.read(), expected)
