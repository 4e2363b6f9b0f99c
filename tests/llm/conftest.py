import pytest

ODD = [
    (1, None, "en", None), (2, "", "en", "a"), (3, "  \n\t ", None, "a"), (4, "one word", "en", "b"),
    (5, "x" * 70_000, "en", "a"), (6, "the same text twice", "en", "a"), (7, "the same text twice", "en", "a"),
    (7, "the same text twice", "en", "a"), (None, "a text without an id", "en", "b"), (8, "Éé ½ 日本 a\n\n b  c 's don't", "fr", "b"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def folder(spark, tmp_path_factory):
    """Writes a data folder with the given documents, labels and benchmark items.

    Documents get extra columns whose names the operators use themselves.
    """

    def write(docs, labels=(), items=()):
        path = str(tmp_path_factory.mktemp("data"))
        clash = "*, 'x' AS shard, 'x' AS score, 'x' AS position, 'x' AS words, 'x' AS code, 'x' AS length"
        spark.createDataFrame(docs, SCHEMA).selectExpr(*clash.split(", ")).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
        return path

    return write


@pytest.fixture(scope="session")
def odd(folder):
    return folder(ODD, [(1, 1, None), (None, 0, 1), (4, None, 0)], [(1, None), (2, ""), (None, "one word"), (3, "one word")])


@pytest.fixture(scope="session")
def empty(folder):
    return folder([])
