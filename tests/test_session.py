"""The session builder applies the settings the jobs rely on."""

from fareweather.session import RECOMMENDED, build_session


def test_session_gets_recommended_and_overriding_settings(spark):
    session = build_session("fareweather-test", **{"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("64m", "67108864", "67108864b")
    assert set(RECOMMENDED) >= {"spark.sql.adaptive.enabled", "spark.sql.files.maxPartitionBytes"}
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
