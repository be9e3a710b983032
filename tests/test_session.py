from paddock.session import MB, scale_conf


def test_partitions_grow_with_input_and_never_drop_below_the_cores():
    small = scale_conf(10 * MB, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 122880
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
