"""Test the corpus pipeline end to end. Texts, insults and benchmark items are synthetic."""

import corpus_pipeline
from tests.builders import rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tickloom.llm.frames import store
from tickloom.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, **tables):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    item = prose(25, "item")
    poem = "\n".join(prose(8, ("verse", n)) for n in range(3))
    texts = {doc_id: prose(30, doc_id) for doc_id in range(100)}
    texts |= {100: None, 101: "", 102: poem, 103: prose(50_000, "long")}
    texts |= {104: f"{prose(40, 'a')}\n{prose(60, 'p')}", 105: f"b\n{prose(60, 'p')}"}
    # Line deduplication reduces document 303 to its last line before near-duplicate detection runs.
    near_duplicates = {
        301: f"{texts[0].upper()} end",
        303: f"{texts[104]}\nposted again",
    }
    toxic = {
        doc_id: f"{prose(9, doc_id)} dimwit. Such a blockhead!"
        for doc_id in range(200, 240)
    }
    dropped_by_stage = [toxic, {300: poem}, near_duplicates, {302: f"Answer: {item}."}]
    data = [
        (doc_id, text, None, None, None if text is None else len(text))
        for group in (texts, {1: texts[1]}, *dropped_by_stage)
        for doc_id, text in group.items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in (*texts, *toxic)]
    data_dir = write_tables(
        spark, tmp_path, documents=data, labels=labels, benchmark=[(1, item)]
    )

    docs = input_docs = with_conflicting_columns(
        create_local_df(spark, data, DOCUMENTS_SCHEMA)
    )
    expected_ids = {row[0] for row in data}
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs, expected_ids = (
            store(stage(spark, docs, data_dir)),
            expected_ids - dropped.keys(),
        )
        assert {doc_id for (doc_id,) in rows(docs, "doc_id")} == expected_ids
        assert docs.dtypes == input_docs.dtypes and preserves_conflicting_columns(docs)
    assert rows(docs.filter("doc_id = 105"), "text", "n_chars") == [("b", 1)]

    tokenized = rows(
        corpus_pipeline.tokenize(spark, docs, data_dir), "doc_id", "text", "round_trips"
    )
    assert tokenized == [
        (doc_id, text or "", True) for doc_id, text in (texts | {105: "b"}).items()
    ]
    assert (
        rows(corpus_pipeline.run(spark, data_dir), "doc_id", "text", "round_trips")
        == tokenized
    )


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
