"""How the checks of the raw tables run."""

from credlake.plans.model import CAPTURE_ISSUANCES_SCHEMA
from credlake.plans.validation import violations


def test_joins_carry_each_column_once(spark, capsys):
    tables = {"capture_issuances": spark.range(9).selectExpr(*[
                  f"cast(id as {kind}) as {name}" for name, kind in (c.split() for c in CAPTURE_ISSUANCES_SCHEMA.split(", "))])}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables["capture_projects"] = tables["capture_issuances"].selectExpr("*", "'x' as country")
        violations(tables).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert shuffles and not any("_row#" in part for part in shuffles)
