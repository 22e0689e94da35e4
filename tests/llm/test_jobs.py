"""Test corpus jobs against reference SQL, and operators and stages on edge-case and empty input."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from reelstock.llm import (
    collocations,
    collocations_sql,
    importance,
    jaccard,
    jaccard_sql,
    mixing,
    mixing_sql,
    personal_data,
    pieces,
    quality_rules,
    quality_rules_sql,
    ranking,
    ranking_sql,
    repeats,
    secret_scan,
    urls,
    urls_sql,
)
from reelstock.llm.corpus import (
    DOCUMENT_COLUMNS,
    SCHEMAS,
    load_corpus_table,
    deduplicate_by_id,
)
from reelstock.llm.piece_model import load_piece_model
from reelstock.llm.spans import detect
from reelstock.workspace import materialize
from tests.llm.support import assert_matches_sql, generate_text
from tests.support import make_df, read_table_rows, collect_tuples

JOBS_WITH_SQL = {
    jaccard.near_duplicate_groups: jaccard_sql.NEAR_DUPLICATE_GROUPS_SQL,
    urls.url_verdicts: urls_sql.URL_RULES_SQL,
    quality_rules.quality_rule_report: quality_rules_sql.TEXT_MEASURES_SQL,
    mixing.source_mix: mixing_sql.SOURCE_TARGETS_SQL,
    collocations.top_collocations: collocations_sql.TOP_COLLOCATIONS_SQL,
    ranking.benchmark_matches: ranking_sql.BENCHMARK_MATCHES_SQL,
}
CONFLICTING_COLUMNS = "size spans key host path kept count row ids copies word target template bad stratum _lane".split()
DOCUMENT_IDS = [1, 2, 3, 4, 5]
ROW_IDS = [None, 1, 1, 2, 2, 3, 4, 5]
OPERATORS = {
    "jaccard": (jaccard.jaccard_join, DOCUMENT_IDS),
    "repeats": (repeats.remove_repeats, DOCUMENT_IDS),
    "personal data": (personal_data.find_personal_data, DOCUMENT_IDS),
    "quality rules": (quality_rules.apply_quality_rules, DOCUMENT_IDS),
    "importance": (
        lambda docs_df: importance.resample_by_importance(docs_df, docs_df),
        DOCUMENT_IDS,
    ),
    "mixing": (mixing.mix_sources, DOCUMENT_IDS),
    "secrets": (secret_scan.find_secrets, ROW_IDS),
    "pieces": (
        lambda docs_df: pieces.encode(docs_df, load_piece_model(), broadcast_bytes=0),
        ROW_IDS,
    ),
    "urls": (
        lambda docs_df: urls.filter_urls(
            docs_df.withColumns({"page_id": col("doc_id"), "url": col("text")}),
            col("lang") == "en",
        ).withColumnRenamed("page_id", "doc_id"),
        ROW_IDS,
    ),
}
# For each operator, a SQL expression over its output and the expected values for ``odd_docs``.
SPANS_EXPR = "transform(spans, span -> concat_ws(':', span.kind, span.start, span.end))"
EXPECTED_VALUES = {
    "jaccard": (
        "array(least(n_shingles, 2), component_id)",
        [[1, 1], [1, 2], [0, 3], [0, 4], [2, 5]],
    ),
    "repeats": (
        "array(least(n_bytes, 99), size(spans))",
        [[14, 0], [17, 0], [0, 0], [0, 0], [99, 0]],
    ),
    "personal data": (SPANS_EXPR, [[], ["email:5:17"], [], [], []]),
    "quality rules": ("n_words", [3, 2, 0, 0, 600_000]),
    "importance": ("kept", [True, True, False, False, True]),
    "mixing": (
        "array(size, taken)",
        [[3, 6], [2, 4], [0, 0], [0, 0], [600_000, 600_000]],
    ),
    "search": ("query_id", [1, 2, 5]),
    "secrets": (SPANS_EXPR, [[]] * 8),
    "pieces": ("if(round_trips, least(n_tokens, 1), -1)", [1, 1, 1, 1, 1, 0, 0, 1]),
    "urls": ("concat(host, path, verdict)", ["allow"] * 8),
}


@pytest.fixture
def odd_docs(spark):
    """Documents with null and duplicate IDs, a very long text, a fake email and internal column name conflicts."""
    rows = [
        (None, "nameless", "en", "a", 8),
        *[(1, "twice the same", "en", "a", 14)] * 2,
        (2, "an older version", None, "a", None),
        (2, "mail jo@mail.test", None, None, None),
        (3, None, None, None, None),
        (4, "", "", "", 0),
        (5, generate_text(Random(0), 600_000), "en", "b", None),
    ]
    docs_df = make_df(spark, rows, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    return materialize(docs_df.coalesce(2), "odd-documents")


def sorted_doc_ids(rows) -> list:
    return sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), JOBS_WITH_SQL[job], data_dir)


def test_deduplicate_by_id_keeps_one_row_per_id(odd_docs):
    deduplicated_df = deduplicate_by_id(
        odd_docs.filter("doc_id IS NULL OR doc_id < 4"), "source"
    )
    assert sorted(collect_tuples(deduplicated_df)) == [
        (1, "twice the same", "a"),
        (2, "mail jo@mail.test", None),
        (3, None, None),
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_edge_case_rows(odd_docs, name):
    operator, expected_ids = OPERATORS[name]
    expression, expected_values = EXPECTED_VALUES[name]
    rows = operator(odd_docs).withColumn("value", expr(expression)).collect()
    assert sorted_doc_ids(rows) == expected_ids
    assert [
        row.value for row in sorted(rows, key=lambda row: row.doc_id or 0)
    ] == expected_values


def test_stages_handle_edge_case_rows(spark, odd_docs, empty_corpus):
    selected, deduplicated, masked, mixed, encoded = (
        stage(spark, odd_docs, empty_corpus).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        tuple(rows[0].asDict()) == DOCUMENT_COLUMNS
        for rows in (selected, deduplicated, masked, mixed)
    )
    assert (
        sorted_doc_ids(selected) == [1, 2, 5]
        and sorted_doc_ids(deduplicated) == sorted_doc_ids(masked) == DOCUMENT_IDS
    )
    assert sorted(masked)[1:4] == [
        (2, "mail [EMAIL]", None, None, 12),
        (3, *[None] * 4),
        (4, "", "", "", 0),
    ]
    assert (
        sorted_doc_ids(mixed) == [1, 1, 2, 2, 5] and sorted_doc_ids(encoded) == ROW_IDS
    )


def test_pipeline_applies_every_stage_end_to_end(spark, sample_dir):
    stage_dfs = [load_corpus_table(spark, sample_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    selected, deduplicated, masked, mixed = (df.collect() for df in stage_dfs[1:-1])

    labels = read_table_rows(sample_dir, "labels")
    selected_ids = set(sorted_doc_ids(selected))
    assert sum(
        (row["doc_id"] in selected_ids) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert sorted_doc_ids(deduplicated) == sorted(
        {row.component_id for row in jaccard.jaccard_join(stage_dfs[1]).collect()}
    )
    assert len(deduplicated) < len(selected) and sorted_doc_ids(
        masked
    ) == sorted_doc_ids(deduplicated)
    detectors = (*personal_data.DETECTORS, *secret_scan.CREDENTIALS)
    for before, after in zip(sorted(deduplicated), sorted(masked)):
        assert not detect(after.text, detectors) and after.n_chars == len(after.text)
        assert (before == after) != bool(detect(before.text, detectors))
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01) and set(
        mixed
    ) <= set(masked)
    decoded_df = stage_dfs[-1].select(
        "doc_id", pieces.decode(col("ids"), load_piece_model())
    )
    assert sorted(collect_tuples(decoded_df)) == sorted(row[:2] for row in mixed)
