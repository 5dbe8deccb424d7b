from haulsight.cli import main
from tests.builders import make_page_stream, pdf, write_files
from tests.comparison import assert_rows_equal


def test_files_can_be_validated_loaded_audited_and_queried(spark, tmp_path, capsys):
    files = {
        "dealers.csv": "h\nD,Hill Trucks,N",
        "service.csv": "h\n1,,D,,,WARRANTY,5,,,,,,,",
        "sales.csv": "h\nbad",
    }
    stage_dir = write_files(tmp_path / "stage", files)
    store_dir = str(tmp_path / "store")
    for args, expected in (
        (["validate", stage_dir], "expected 4 fields, found 1"),
        (["audit", stage_dir, store_dir], "SUSPICIOUS"),
        (["load", stage_dir, store_dir], "files_skipped"),
        (["copy", stage_dir, store_dir, "sales", "SALES*", "--headers", "2"], "LOADED"),
        (["gate", stage_dir, store_dir, "--expect", "dealers=1"], "MATCH"),
        (
            [
                "sql",
                store_dir,
                "SELECT concat(count(*), ' x ', max(dealer_name)) FROM dealers",
            ],
            "1 x Hill Trucks",
        ),
    ):
        main(args)
        assert expected in capsys.readouterr().out


def test_documents_can_be_indexed_and_searched(spark, tmp_path, capsys):
    stage_dir = write_files(
        tmp_path / "stage", {"T2000.pdf": pdf([make_page_stream("Bleed the brakes")])}
    )
    store_dir = str(tmp_path / "store")
    for options in ([], ["--meaning"]):
        main(["index", stage_dir, store_dir, *options])
        main(
            [
                "search",
                store_dir,
                "brakes",
                "--limit",
                "1",
                "--where",
                "model_number=T2000",
                "--where",
                "chunk_index=0",
            ]
        )
        assert "Bleed the brakes" in capsys.readouterr().out


def test_query_result_can_be_written_to_parquet(spark, empty_dir, tmp_path):
    main(["query", "count_rows", empty_dir, "--output", str(tmp_path / "result")])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), [(0,)])


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert "odometer_rollbacks              Visits at which" in capsys.readouterr().out
