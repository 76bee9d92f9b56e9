"""Jobs that read the merged survey several times join it once."""

from equimap.operators import model
from equimap.plans import survey


def test_rows_are_merged_before_a_fit_only_where_many_are_equal(spark):
    rows = spark.range(400).selectExpr("id % 2 AS target", "id AS own", "id % 5 AS shared")
    sizes = {}
    for feature in ("own", "shared"):
        design = model.prepare_design(rows, "target", [feature])
        sizes[feature] = design.rows.count()
        weight = design.rows.groupBy().sum("_weight").first()[0]
        assert weight == design.total_weight == 400
        design.release()
    copied = model.prepare_design(rows.union(rows.where("own = 0")), "target", ["own"])
    assert copied.rows.count() == 401  # the one copy is not worth moving every row
    copied.release()
    assert sizes == {"own": 400, "shared": 10}
