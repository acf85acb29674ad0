"""Session settings and storage locations."""
from lakeshore import session


def test_prepare_pins_utc_and_adaptive_execution(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_locations_live_below_the_shared_folder(spark):
    root = session.storage_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert session.table_location(spark, "t").startswith(root + "/lakeshore/tables/")
    a, b = session.run_location(spark, "x"), session.run_location(spark, "x")
    assert a != b and a.startswith(root)


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """A stand-in exposing only what storage_root reads."""

    def __init__(self, values, folder=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(folder)


def test_storage_root_order():
    wh = {"spark.sql.warehouse.dir": "file:/wh/"}
    assert session.storage_root(_Session({**wh, "spark.checkpoint.dir": "hdfs:/c/"}, "file:/x")) == "hdfs:/c"
    assert session.storage_root(_Session(wh, "hdfs:/ctx/")) == "hdfs:/ctx"
    assert session.storage_root(_Session(wh)) == "file:/wh"
