import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.helpers import get_env_dir, shard_row, write_shard, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a UTC offset that is not a whole hour to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the provided sample tables."""
    return str(get_env_dir("TEST_DATA_DIR") / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to get the query plans of large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def crawl(tmp_path):
    """Return a directory of raw shards with synthetic conversations: 50 valid pairs, 2 to drop and 1 malformed row."""
    crawl_dir = tmp_path / "crawl ü+1"
    write_shard(
        crawl_dir / "forum_shard_00000.parquet",
        [shard_row(pair_id) for pair_id in range(20)],
    )
    write_shard(
        crawl_dir / "forum_old_shard_00001.parquet",
        [shard_row(pair_id) for pair_id in range(20, 30)],
    )
    write_shard(
        crawl_dir / "news_shard_00000.parquet",
        [shard_row(pair_id, score_delta=5.0) for pair_id in range(30, 50)],
    )
    invalid_rows = [
        shard_row(50, score_delta=0.0),
        shard_row(51, score_delta=-1.0),
        shard_row(52, chosen="["),
    ]
    write_shard(crawl_dir / "spoilt_shard_00000.parquet", invalid_rows)
    write_shard(crawl_dir / "nested" / "forum_shard_00009.parquet", [shard_row(53)])
    (crawl_dir / "forum_notes.txt").write_text("not a shard")
    return crawl_dir
