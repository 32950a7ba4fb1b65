"""Tests for running a corpus operator from the command line."""

from farelake.llm import __main__ as command_line


def test_job_writes_output(spark, monkeypatch, sample_dir, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        [
            "repetition-verdicts",
            "--snapshot",
            sample_dir,
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )

    output_df = spark.read.parquet(str(tmp_path / "verdicts"))
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert output_df.count() == docs_df.count() and "kept" in output_df.columns
