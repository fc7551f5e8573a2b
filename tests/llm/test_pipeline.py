"""Test the pipeline and built-in jobs on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest

import corpus_pipeline
from formloom.llm import jobs
from formloom.llm.__main__ import main
from formloom.llm.token_store import read_token_store
from formloom.sources.scratch import scratch_table
from formloom.sources.tables import local_table
from tests.llm.samples import make_documents_df, junk, prose
from tests.plain.terms import group_by

ITEM, PASSAGE = prose(1001, 30), prose(1002, 60)
CLEAN = {n: prose(n, 80 + n % 50) for n in range(300)}
JUNK = {n: junk(n, 80) for n in range(300, 360)}
INJECTED_DOCS = {
    400: CLEAN[7],
    401: CLEAN[8].replace("\n", " ").replace(". K", ". k"),
    402: f"{PASSAGE} {prose(402, 90)}",
    403: f"{prose(403, 90)}\n{PASSAGE}",
    404: f"{prose(404, 90)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK) if n % 3]
    documents = make_documents_df(spark, {**CLEAN, **JUNK, **INJECTED_DOCS}.items())
    tables = {
        "documents": documents.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "labels": local_table(
            spark, [*labels, (None, 1), (0, None)], "doc_id long, quality int"
        ),
        "benchmark": local_table(spark, [(1, ITEM)], "item_id long, text string"),
        "pages": documents.selectExpr(
            "doc_id AS page_id", "host AS url", "text AS html"
        ),
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_each_stage_affects_only_targeted_documents(spark, folder):
    docs = source_df = jobs.read_table(spark, folder, "documents")
    affected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, scratch_table(stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        affected_ids.append(
            {row.doc_id for row in set(input_df.collect()) - set(docs.collect())}
        )
    assert affected_ids == [set(JUNK), {400, 401}, {403}, {404}]
    assert docs.filter("n_chars != length(text)").isEmpty()


def test_packed_sequences_match_retained_text(spark, folder, ids_of_text):
    expected_texts = {
        **CLEAN,
        402: INJECTED_DOCS[402],
        403: INJECTED_DOCS[403].removesuffix(PASSAGE),
    }
    pieces_by_doc = group_by(
        sorted(corpus_pipeline.run(spark, folder).collect()), lambda row: row.doc_id
    )
    assert {
        doc_id: np.frombuffer(
            b"".join(piece.token_ids for piece in doc_pieces), "<u4"
        ).tolist()
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == {doc_id: ids_of_text(text) for doc_id, text in expected_texts.items()}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_documents, odd_texts, no_documents, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, odd_documents, folder)
    doc_ids = [row.doc_id for row in result.collect()]
    assert doc_ids and set(doc_ids) <= set(odd_texts)
    if name != "packing":
        assert result.dtypes == odd_documents.dtypes and len(doc_ids) == len(
            set(doc_ids)
        )
    assert stage(spark, no_documents, folder).isEmpty()


def test_cli_writes_token_store_and_output(spark, folder, tmp_path):
    store = f"{tmp_path}/store"
    output = f"{tmp_path}/output"
    main(
        [
            "bit_packed_tokens",
            f"--data={folder}",
            f"--store={store}",
            f"--output={output}",
        ]
    )
    assert (
        read_token_store(spark, store).count()
        == spark.read.parquet(output).count()
        == 365
    )


COLUMNS = {
    "positive_unlabelled_quality": (
        "doc_id long, held_out boolean, score double, predicted int, prior double"
    ),
    "bit_packed_tokens": "doc_id long, start long, n_tokens long, ids_crc32 long",
    "warc_round_trip": (
        "page_id long, payload_bytes long, payload_digest string, record_type string,"
        " refers_to long"
    ),
    "online_packing": (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
        " offset long"
    ),
    "consensus_main_text": "page_id long, url string, text string, n_chars long",
    "suffix_array_dedup": (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ),
    "likelihood_ratio_rules": (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"
    ),
    "recurrent_lm_scores": (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double"
    ),
    "benchmark_contamination": (
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string,"
        " contaminated boolean"
    ),
    "simhash_groups": "doc_id long, fingerprint string, component_id long",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_job_returns_expected_schema_and_all_input_ids(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    assert result.dtypes == local_table(spark, [], COLUMNS[name]).dtypes
    assert {row[0] for row in result.collect()} == {*CLEAN, *JUNK, *INJECTED_DOCS}
