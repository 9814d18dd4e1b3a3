from __future__ import annotations

from procura.operators.graph import supplier_identity_clusters


def test_a_long_chain_of_shared_names_is_one_cluster(spark):
    pairs = [(i + j, f"NAME {i:03}") for i in range(130) for j in (0, 1)] + [(900, "ALONE"), (901, None)]
    lines = spark.createDataFrame([(20_000_000_000 + ruc, name) for ruc, name in pairs], "supplier_ruc long, supplier_name string")
    found = {r.supplier_ruc - 20_000_000_000: (r.cluster_id - 20_000_000_000, r.rucs_in_cluster, r.names_in_cluster)
             for r in supplier_identity_clusters(lines, cleaned=True).collect()}
    assert found == {i: (0, 131, 130) for i in range(131)} | {900: (900, 1, 1), 901: (901, 1, 0)}
