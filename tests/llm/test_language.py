import pytest
from pyspark.sql.functions import col, map_values

from ablens.llm import queries
from ablens.llm.language import (
    identify_language,
    is_in_languages,
    markup_language,
    train_text_model,
)
from tests.helpers import create_df, rows
from tests.llm.corpus import generate_text, read_table_rows, with_clashing_columns

# Two synthetic languages that differ only by a letter substitution. Their one shared word therefore favours neither.
SHARED_WORD = "zuzu"
FIRST_LANGUAGE_TEXT = f"{generate_text(300, 0, ['ba', 'ke', 'ab'])} {SHARED_WORD}"
SECOND_LANGUAGE_TEXT = FIRST_LANGUAGE_TEXT.translate(
    str.maketrans("bakeBAK", "motiMOT")
)


@pytest.fixture(scope="module")
def model(spark):
    records = [
        ("aa", FIRST_LANGUAGE_TEXT),
        ("bb", SECOND_LANGUAGE_TEXT),
        (None, "unlabelled"),
        ("aa", None),
    ]
    return train_text_model(create_df(spark, records, "lang string, text string"))


def run_language_id(spark, model, records):
    df = create_df(
        spark, records, "name string, text string, url string, language string"
    ).coalesce(2)
    return identify_language(
        with_clashing_columns(df), model, col("text"), col("url"), col("language")
    )


def test_priors_decide_language_only_for_ambiguous_text(
    spark, model, without_broadcasts
):
    prior_rows = [
        ("crowd", FIRST_LANGUAGE_TEXT, f"http://www.site{i % 3}.com/", "aa")
        for i in range(60)
    ]
    prior_rows += [
        ("crowd", SECOND_LANGUAGE_TEXT, url, "bb")
        for url in ("bb.site0.com", "www.other.com", "a.co.bb")
        for _ in range(12)
    ]
    cases = {
        "corpus": (SHARED_WORD, "http://new.org", None, "aa"),
        "suffix": (SHARED_WORD, "http://new.co.bb", None, "bb"),
        "domain": (SHARED_WORD, "http://new.other.com", None, "bb"),
        "host": (SHARED_WORD, "https://BB.site0.com:8080/page", None, "bb"),
        "markup": (SHARED_WORD, "http://new.net", "BB-x", "bb"),
        "text": (FIRST_LANGUAGE_TEXT * 300, "http://bb.site0.com", "bb", "aa"),
        "foreign": (
            "Съешь же ещё этих мягких булок " * 3,
            "http://www.site1.com",
            "aa",
            "und",
        ),
        "no letters": ("12 + 34", "http://www.site1.com", "zz", "und"),
        "nulls": (None, None, None, "und"),
        "only markup": ("", None, "bb", "bb"),
    }
    result_df = run_language_id(
        spark,
        model,
        [*prior_rows, *((name, *case[:3]) for name, case in cases.items())],
    )
    actual = rows(
        result_df,
        "name",
        "language",
        is_in_languages(["aa", "bb"]),
        map_values("posteriors"),
    )
    assert len(actual) == len(prior_rows) + len(cases)
    assert {row[0]: row[1] for row in actual if row[0] != "crowd"} == {
        name: case[3] for name, case in cases.items()
    }
    assert all(
        passes_filter == (code != "und") and sum(posteriors) == pytest.approx(1)
        for _, code, passes_filter, posteriors in actual
    )


def test_row_is_excluded_from_own_prior_and_tie_resolves_to_first_code(spark, model):
    result_df = run_language_id(
        spark, model, [("tie", f"{SHARED_WORD} " * 9, "host", None)]
    )
    assert rows(result_df, "language", "confidence") == [("aa", pytest.approx(0.5))]


def test_query_accuracy_on_held_out_documents_and_pages(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    predictions = queries.corpus_languages(spark, data_dir).toPandas()
    labels_by_id_column = {
        "doc_id": dict(read_table_rows(data_dir, "documents", "doc_id", "lang")),
        "page_id": {
            page_id: url.split("/")[3]
            for page_id, url in read_table_rows(data_dir, "pages", "page_id", "url")
        },
    }
    for id_column, labels in labels_by_id_column.items():
        assert sorted(predictions[id_column].dropna()) == sorted(labels)
        held_out = predictions[predictions["held_out"]].dropna(subset=id_column)
        assert (held_out["language"] == held_out[id_column].map(labels)).mean() >= 0.98


def test_extracts_declared_language_from_markup(spark):
    snippets = [
        "<HTML class=x lang='pt-BR'>",
        '<meta content="de" http-equiv="Content-Language">',
        "<p lang=fr>",
        None,
    ]
    actual = rows(
        create_df(spark, [(snippet,) for snippet in snippets], "html string"),
        markup_language(col("html")),
    )
    assert actual == [("pt",), ("de",), (None,), (None,)]


def test_empty_tables(spark, model):
    assert rows(run_language_id(spark, model, [])) == []
    untrained_model = train_text_model(create_df(spark, [], "lang string, text string"))
    assert rows(
        run_language_id(
            spark, untrained_model, [("any", FIRST_LANGUAGE_TEXT, "host", "aa")]
        ),
        "language",
    ) == [("und",)]
