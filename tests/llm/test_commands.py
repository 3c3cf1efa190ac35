from crawlframes import cli
from crawlframes.llm.__main__ import COMMANDS
from tests.llm.support import table


def test_job_runs_from_cli(spark, tmp_path):
    embeddings = table(
        spark,
        [(0, [1.0]), (1, [-1.0]), (2, [2.0])],
        "vec_id bigint, embedding array<float>",
    )
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    cli.main(
        f"nearest-embeddings --input-dir {tmp_path} --output-dir {tmp_path}/out --k 2".split(),
        COMMANDS,
    )
    output_df = spark.read.parquet(str(next(tmp_path.glob("out/*/nearest_embeddings"))))
    assert sorted(output_df.collect()) == [(0, 1, 0, 0), (0, 2, 2, 0)]
