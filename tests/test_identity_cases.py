"""Identity clusters follow links of any length between ids and names."""

from tests.helpers import at, lines
from tillsight.operators import identity


def test_chain_of_links_forms_one_cluster(spark):
    # Made-up employee ids and names for the test: 1-Ann-2-Bo-3 is one chain, 4 stands alone,
    # 5 never appears with a name.
    rows = [(1, "Ann"), (2, "Ann"), (2, "Bo"), (3, "Bo"), (3, "Bo"), (4, "Cy"), (5, None), (None, "Dee")]
    df = lines(spark, [{"employee_id": i, "employee_name": n, "ts": at("09:00")} for i, n in rows])
    got = {r.employee_id: (r.cluster_id, r.cluster_ids, r.cluster_names)
           for r in identity.identity_clusters(spark, df).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 1, 1), 5: (5, 1, 0)}


def test_long_chain_settles(spark):
    n = 12
    rows = []
    for i in range(1, n + 1):
        rows.append({"employee_id": i, "employee_name": f"name{i}", "ts": at("09:00")})
        rows.append({"employee_id": i + 1, "employee_name": f"name{i}", "ts": at("09:00")})
    got = identity.identity_clusters(spark, lines(spark, rows)).collect()
    assert {r.cluster_id for r in got} == {1}
    assert all(r.cluster_ids == n + 1 and r.cluster_names == n for r in got)


def test_chain_of_three_hundred_ids_forms_one_cluster(spark):
    # Made-up ids and names for the test: each name is shared by two neighbouring ids.
    rows = [{"employee_id": i + k, "employee_name": f"name{i}", "ts": at("09:00")} for i in range(1, 300) for k in (0, 1)]
    got = identity.identity_clusters(spark, lines(spark, rows)).collect()
    assert {(r.cluster_id, r.cluster_ids, r.cluster_names) for r in got} == {(1, 300, 299)}
