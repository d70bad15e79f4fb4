import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source[, lang]]) rows."""

    def build(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture
def corpus(tmp_path):
    """Writes a table into a fresh corpus folder and returns the folder."""

    def write(df, table="documents"):
        df.write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write
