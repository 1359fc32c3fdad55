import pytest


@pytest.fixture(autouse=True)
def two_shuffle_partitions(request):
    """Use two shuffle partitions, since task overhead dominates these tests' many small jobs."""
    if "spark" not in request.fixturenames:
        yield
        return
    spark_conf = request.getfixturevalue("spark").conf
    original_partitions = spark_conf.get("spark.sql.shuffle.partitions")
    spark_conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark_conf.set("spark.sql.shuffle.partitions", original_partitions)
