import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ablens.llm import queries
from tests.helpers import create_df, rows
from tests.llm.corpus import (
    brute_force_components,
    read_table_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def survivors(spark, data_dirs):
    return dict(
        rows(corpus_pipeline.run(spark, data_dirs["sf0.01"]), "doc_id", "token_ids")
    )


def test_pipeline_tokenizes_clean_documents_and_drops_the_rest(survivors, data_dirs):
    texts = dict(read_table_rows(data_dirs["sf0.01"], "documents", "doc_id", "text"))
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    assert all(
        tokenizer.decode(ids) == texts[doc_id] for doc_id, ids in survivors.items()
    )
    assert not any(
        links
        for *_, links in brute_force_components(
            [(doc_id, texts[doc_id]) for doc_id in survivors]
        )
    )

    is_toxic = dict(read_table_rows(data_dirs["sf0.01"], "labels", "doc_id", "toxic"))
    benchmark_items = [
        text for (text,) in read_table_rows(data_dirs["sf0.01"], "benchmark", "text")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    singleton_ids = {
        doc_id
        for doc_id, *_, links in brute_force_components(texts.items())
        if not links
    }
    clean_ids = {
        doc_id
        for doc_id in singleton_ids - contaminated_ids
        if is_toxic.get(doc_id) == 0
    }
    assert not contaminated_ids & survivors.keys()
    # Some low-quality documents are labelled toxic even though they no longer contain an insult.
    is_prose = dict(read_table_rows(data_dirs["sf0.01"], "labels", "doc_id", "quality"))
    assert not any(is_toxic.get(doc_id) and is_prose[doc_id] for doc_id in survivors)
    assert len(clean_ids & survivors.keys()) >= 0.98 * len(clean_ids)


def test_each_stage_drops_expected_rows(spark, data_dirs, survivors):
    data_dir = data_dirs["sf0.01"]
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    first, second, third = [
        texts[doc_id] for doc_id in sorted(survivors) if len(texts[doc_id]) > 1000
    ][:3]
    # The insults and the corrupted text are synthetic test data.
    expected_drops = {
        "toxicity": [(1, f"{first} you stupid worthless idiot")],
        "language_id": [
            (2, None),
            (3, ""),
            (4, "#### 1234"),
            (5, "qxzj wvkq ÿþýü zzqx " * 9),
        ],
        "near_duplicates": [(11, f"{first} the"), (12, first), (None, third)],
        "decontamination": [
            (20, f"{third} {read_table_rows(data_dir, 'benchmark', 'text')[0][0]}")
        ],
        "sentencepiece": [],
    }
    records = [
        (10, first),
        (10, first),
        (30, f"{second} " * 200),
        *(row for stage_rows in expected_drops.values() for row in stage_rows),
    ]
    records = [(*record, None, None, None) for record in records]
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark,
            with_clashing_columns(create_df(spark, records, SCHEMA).coalesce(2)),
            data_dir,
        )
        input_ids, records = {record[0] for record in records}, rows(result_df)
        assert input_ids - {record[0] for record in records} == {
            doc_id for doc_id, _ in expected_drops[name]
        }
        assert (
            result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            or name == "sentencepiece"
        )
    assert sorted(record[0] for record in records) == [10, 30]


def test_empty_tables_return_no_rows(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_df(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
