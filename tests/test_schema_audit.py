import pytest

from lakeshore.sources.readers import read_csv_untyped
from lakeshore.sources.schema_audit import audit_schema

DECLARED = [("a", "int"), ("b", "double"), ("c", "timestamp"), ("d", "int")]


@pytest.mark.parametrize("values, want", [
    (["1", "-7", "+2147483647"], "int"), (["1", "2147483648"], "bigint"), (["1", "9223372036854775808"], "double"),
    (["1", "2.0"], "double"), (["1e5", ".5", "NaN", "-Infinity"], "double"), (["1d"], "string"), ([" 1"], "string"),
    (["2020-01-01T00:00:00", "2020-01-01 10:11:12.123456", "2020-02-29"], "timestamp"), (["2021-02-29"], "string"),
    (["2020"], "int"), (["2020", "2020-01-01"], "string"), (["1", "N"], "string"), ([None, ""], "string"), ([None, "3"], "int"), ([None], None),
])
def test_narrowest_type_of_all_values(spark, values, want):
    table = spark.createDataFrame([(v,) for v in values], "x string").repartition(3)
    row = audit_schema(table, DECLARED).first()
    assert row.inferred_type == want and row.differs == (want not in (None, "int"))


def test_one_late_value_changes_the_type(spark, scratch):
    with open(f"{scratch}/rides.csv", "w") as file:
        file.write("id,total.amount,at,flag,more\n")
        file.writelines(f"{i},{i}.5,2020-01-01T00:00:00,1,\n" for i in range(20000))
        file.write("20001,3.5,2020-01-01T00:00:00,N,\n")
    audit = audit_schema(read_csv_untyped(spark, f"{scratch}/rides.csv"), DECLARED)
    assert audit.dtypes[0] == ("position", "int")
    assert [tuple(r) for r in audit.orderBy("position").collect()] == [
        (1, "id", "a", "int", "int", False), (2, "total.amount", "b", "double", "double", False),
        (3, "at", "c", "timestamp", "timestamp", False), (4, "flag", "d", "int", "string", True), (5, "more", None, None, None, False)]


def test_column_without_a_declared_type_differs(spark):
    rows = spark.createDataFrame([("1",) * 5], "p string, q string, r string, s string, t string")
    assert [r.differs for r in audit_schema(rows, DECLARED).orderBy("position").collect()] == [False, True, True, False, True]


def test_no_rows(spark):
    assert [r.inferred_type for r in audit_schema(spark.createDataFrame([], "p string, p2 string"), DECLARED).collect()] == [None, None]
