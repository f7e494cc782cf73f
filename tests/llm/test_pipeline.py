import pytest

import corpus_pipeline
from daybook.llm import recipe
from daybook.workspace import stage
from tests.llm.corpus import generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long,"
    " n_replaced int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Synthetic test data: a toxic term, an email address and a benchmark question.
INSULT = "zorblax"
ADDRESS = "jo@mail.example.com"
QUESTION = generate_text(777, 25)


def write_corpus(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    texts = {
        n: generate_text(n, 200) + ("" if n % 4 else f" {INSULT}") for n in range(160)
    }
    texts |= {
        200: texts[1].upper(),
        201: f"{generate_text(201, 90)} {QUESTION}",
        203: None,
        204: "",
    }
    texts |= {
        202: f"{generate_text(202, 90)} {ADDRESS} for Mary Quill",
        None: generate_text(205, 90),
    }
    rows = [
        (
            doc_id,
            text,
            ["en", "de", None][n % 3],
            ["web", "web", "web", "books", None][n % 5],
            0,
            7,
        )
        for n, (doc_id, text) in enumerate(texts.items())
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(160)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows + rows[:3],
        labels=labels,
        benchmark=[(1, QUESTION)],
    )

    stage_dfs = [recipe.read_table(spark, data_dir, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir)))
    raw, non_toxic, deduplicated, decontaminated, pseudonymized, sampled = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert raw.keys() - non_toxic.keys() == set(range(0, 160, 4))
    assert non_toxic.keys() - deduplicated.keys() == {200, 204} and stage_dfs[
        2
    ].count() == len(deduplicated)
    assert deduplicated.keys() - decontaminated.keys() == {201}
    assert {
        doc_id
        for doc_id in decontaminated
        if pseudonymized[doc_id] != decontaminated[doc_id]
    } == {202}
    assert ADDRESS not in pseudonymized[202].text and pseudonymized[202].n_chars == len(
        pseudonymized[202].text
    )
    assert 0.3 < len(sampled) / len(pseudonymized) < 0.7
    assert all(row[:6] == pseudonymized[doc_id] for doc_id, row in sampled.items())


@pytest.mark.parametrize("rows", [[], [(None,) * 6]], ids=["no rows", "only nulls"])
def test_empty_or_all_null_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=rows)
        ).collect()
        == []
    )
