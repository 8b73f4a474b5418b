"""Tests that end-to-end vector store runs report every record's outcome and lose no stored rows."""

from collections import Counter

from hoopmart.queries import store_runs
from tests.compare import run_duckdb, to_sorted_rows


def test_every_pending_record_has_expected_outcome(spark, odd_tables):
    expected = run_duckdb(
        odd_tables,
        """select record_id, case
            when record_id < max(record_id) over (partition by entity_type, entity_id)
                then 'superseded'
            when entity_name is null or len(entity_name) > 100 or len(entity_type) > 20
                or len(summary) > 2000 then 'rejected'
            when list_contains(stored, summary) then 'unchanged'
            when stored is not null then 'updated' else 'inserted' end
        from pending_summaries left join (
            select entity_type, entity_id, list(summary) as stored
            from entity_embeddings group by all
        ) using (entity_type, entity_id)""",
    )
    records = store_runs.checked_embedding_run(spark, str(odd_tables)).collect()
    assert sorted((row.record_id, row.outcome) for row in records) == to_sorted_rows(
        expected
    )
    for row in records:
        assert bool(row.bad_columns) == (row.outcome == "rejected")
        assert bool(row.embedding) == (row.outcome in ("inserted", "updated"))
        assert row.stored_rows == 1 or not row.embedding


def test_feed_to_vector_store_upserts_only_changed_entities(spark, data_root):
    data_dir = data_root / "sf0.001"
    counts_before = Counter(
        to_sorted_rows(
            run_duckdb(data_dir, "select entity_type, entity_id from entity_embeddings")
        )
    )
    rows = store_runs.feed_to_vector_store(spark, str(data_dir)).collect()
    counts_after = Counter(row[:2] for row in rows)
    assert counts_before.keys() <= counts_after.keys() and "updated" in {
        row.outcome for row in rows
    }
    for row in rows:
        if row.outcome == "kept":
            assert counts_after[row[:2]] == counts_before[row[:2]]
        else:
            assert (counts_after[row[:2]], row.embedded_at) == (
                1,
                store_runs.LAST_NIGHTLY_RUN,
            )
            assert row.outcome == (
                "updated" if row[:2] in counts_before else "inserted"
            )
