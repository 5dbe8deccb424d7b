import pytest
from pyspark.errors import PythonException

from haulsight.documents.extraction import extract_text
from haulsight.sources.stage import Stage
from tests.builders import make_page_stream, pdf
from tests.comparison import assert_rows_equal, get_query_plan

FILES = {
    "top.pdf": b"\x00\xff",
    "empty.csv": b"",
    "_SUCCESS": b"x",
    ".hidden/_also hidden": b"xy",
    "100% [a+b] {c}/%20 é🚚*.txt": "é".encode(),
    "a=1/b/c/d/12:30.txt": b"deep",
}


@pytest.fixture
def stage(spark, tmp_path):
    return Stage(spark, str(tmp_path / "a stage [50%+] é"))


def test_uploaded_files_round_trip(spark, stage):
    stage.upload(
        spark.createDataFrame(FILES.items(), "relative_path string, content binary")
    )
    listing_df = stage.list_files()
    assert_rows_equal(
        listing_df.drop("modified_at"),
        [(path, len(content)) for path, content in FILES.items()],
    )
    assert_rows_equal(stage.read(listing_df), FILES.items())


def test_empty_stage_lists_no_files(spark, stage):
    stage.upload(spark.createDataFrame([], "relative_path string, content binary"))
    assert_rows_equal(stage.read(stage.list_files()), [])


@pytest.mark.parametrize("path", ["../outside.txt", "/absolute.txt"])
def test_upload_rejects_paths_outside_the_stage(spark, stage, path):
    with pytest.raises(PythonException, match="below the stage"):
        stage.upload(
            spark.createDataFrame([(path, "x")], "relative_path string, content string")
        )


def test_file_read_and_extraction_run_in_the_same_python_worker(spark, stage):
    files = [(f"{n}.pdf", pdf([make_page_stream(f"guide {n}")])) for n in range(9)]
    stage.upload(spark.createDataFrame(files, "relative_path string, content binary"))
    texts_df = extract_text(stage.read(stage.list_files())).select(
        "relative_path", "extracted_text"
    )
    assert (
        "MapInArrow" not in get_query_plan(texts_df)
        and get_query_plan(texts_df).count(") ArrowEvalPython") == 1
    )
    assert_rows_equal(texts_df, [(f"{n}.pdf", f"guide {n}") for n in range(9)])
