"""Every stage's decisions take effect, and what is clean comes out whole."""

import hashlib

import corpus_pipeline
from tests.helpers import create_df, parametrize_computation, parametrize_analyses, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    sort_rows,
    with_clashing_columns,
)
from tiecast.llm.documents import DOCUMENT_COLUMNS
from tiecast.sources.scratch import new_scratch_path
from tiecast.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus():
    """Rows of id, text and the text that must remain, and a benchmark. All are made up."""
    writer = TextGenerator(13)
    clean = [writer.prose(5) for _ in range(70)]
    question = writer.words(30)
    long, own = writer.prose(500), writer.prose(5)
    cases = [(text, text) for text in [*clean[:-1], long]]
    cases += [(f"{own}\n{clean[0].splitlines()[0]} again", own), (clean[1], None)]
    cases += [
        (clean[2].replace("\n", " "), None),
        (f"{writer.prose(4)} {question}", None),
    ]
    cases += [(f"{clean[3]}\n{writer.words(20)}", None)]
    cases += [
        (text, None)
        for text in [writer.prose(5).replace(" ", "$$$ "), *EDGE_CASE_TEXTS]
    ]
    cases = [(i, *case) for i, case in enumerate(cases)]
    cases += [(5, clean[5], None), (None, clean[-1], clean[-1])]
    return cases, [(1, question), (2, None)]


def write_data_dir(spark, cases, items):
    folder = new_scratch_path(spark, "data")
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, ((i, text, "en", None, None) for i, text, _ in cases)
    )
    with_clashing_columns(docs).write.parquet(table_path(folder, "documents"))
    create_df(spark, "item_id long, text string", items).write.parquet(
        table_path(folder, "benchmark")
    )
    return folder


def prepared(spark):
    return corpus_pipeline.run(spark, write_data_dir(spark, *make_corpus()))


def stages_without_rows(spark):
    folder = write_data_dir(spark, [], [])
    docs = spark.read.parquet(table_path(folder, "documents"))
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    shapes = [(i, result.columns, result.count()) for i, result in enumerate(results)]
    return create_df(spark, "stage int, columns array<string>, n_rows long", shapes)


def make_edge_case_rows():
    """Texts that are null, empty or tiny, one of them without an id, and a long one twice."""
    long = (100, TextGenerator(21).prose(400))
    return [*enumerate(EDGE_CASE_TEXTS), (None, None), long, long]


def make_stage_runner(name, stage):
    def run(spark):
        folder = write_data_dir(
            spark, [(*row, None) for row in make_edge_case_rows()], [(1, "two words")]
        )
        return stage(spark, spark.read.parquet(table_path(folder, "documents")), folder)

    run.__name__ = name
    return run


@parametrize_analyses(
    *(make_stage_runner(*stage) for stage in corpus_pipeline.STAGES), on=[None]
)
def test_each_stage_alone_on_odd_rows(analysis, result):
    odd = make_edge_case_rows()
    name = analysis.__name__
    if name == "byte_bpe":
        digests = [
            (i, hashlib.sha256((text or "").encode()).hexdigest()) for i, text in odd
        ]
        assert rows(result, "doc_id", "decoded_sha256") == sort_rows(digests)
        return
    kept = {
        "quality_rules": odd[-2:],
        "line_dedup": [(i, text or "") for i, text in odd],
        "near_dedup": odd[:-1],
        "decontamination": [row for row in odd if row[1] != "two words"],
    }
    assert result.column_names == list(DOCUMENT_COLUMNS)
    assert rows(result, "doc_id", "text") == sort_rows(kept[name])


@parametrize_computation(prepared)
def test_only_clean_text_is_encoded(result):
    cases, _ = make_corpus()
    expected = [
        (i, hashlib.sha256(text.encode()).hexdigest()) for i, _, text in cases if text
    ]
    assert rows(result, "doc_id", "decoded_sha256") == sort_rows(expected)
    assert all(len(ids) == n for ids, n in rows(result, "token_ids", "n_tokens"))


@parametrize_computation(stages_without_rows)
def test_empty_table_keeps_its_columns(result):
    *filters, last = rows(result)
    assert filters == [(i, list(DOCUMENT_COLUMNS), 0) for i in range(4)]
    assert last == (4, ["doc_id", "token_ids", "n_tokens", "decoded_sha256"], 0)
