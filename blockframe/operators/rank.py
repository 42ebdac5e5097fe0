"""Which addresses matter most in the payment network: a damped random walk along payments.

A walker at an address follows one of its payments, weighted by how many
transactions make it, and now and then starts over anywhere. An address ranks
high if the walker is often there.

Payers and receivers of a transaction are never paired for the walk. What its
payers hand on is added up per transaction and then given to each receiver, so
a round costs as many rows as there are addresses in transactions, however
many payers and receivers meet in one. Rounds name addresses and transactions
by numbers, which take a fraction of the room of their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockframe.operators.archive import Ledger, inputs, outputs
from blockframe.sinks.storage import stored


def _roles(distinct_txs: DataFrame | Ledger) -> DataFrame:
    """``(tx_id, address, pays, paid, fan)``, once per address of a transaction; ``fan`` counts its receivers."""
    side = lambda rows, pays: rows.where(F.col("address").isNotNull()).select(
        "tx_id", "address", F.lit(pays).alias("pays"), F.lit(1 - pays).alias("paid"))
    both = side(inputs(distinct_txs), 1).unionByName(side(outputs(distinct_txs), 0))
    roles = both.groupBy("tx_id", "address").agg(F.max("pays").alias("pays"), F.max("paid").alias("paid"))
    return roles.withColumn("fan", F.sum("paid").over(Window.partitionBy("tx_id")))


def _payers(roles: DataFrame) -> DataFrame:
    """``(address, payers)``: how many other addresses pay each address; those that nobody pays are left out.

    Transactions with the same payers are taken together. An address that only
    one such group pays has its count at once. Only for the others are the
    members of the groups listed.
    """
    groups = roles.where("pays = 1").groupBy("tx_id").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list("address")), "\n"), 256).alias("group"), F.count("*").alias("members"))
    paid = roles.where("paid = 1").join(groups, "tx_id").groupBy("address", "group").agg(
        F.first(F.col("members") - F.col("pays")).alias("others")).checkpoint()
    per_address = paid.groupBy("address").agg(F.count("*").alias("groups"), F.first("others").alias("payers"))
    single = per_address.where("groups = 1").select("address", "payers")
    members = groups.groupBy("group").agg(F.min("tx_id").alias("tx_id")).join(
        roles.where("pays = 1").select("tx_id", F.col("address").alias("payer")), "tx_id")
    several = (paid.join(per_address.where("groups > 1").select("address"), "address").join(members, "group")
               .where("address != payer").select("address", "payer").distinct()
               .groupBy("address").agg(F.count("*").alias("payers")))
    return single.unionByName(several).where("payers > 0")


def address_rank(distinct_txs: DataFrame | Ledger, damping: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """``(address, payers, rank)`` of every address; ranks add up to 1.

    An address does not pay itself, so change is left out. From an address that
    pays nobody the walker starts over. ``damping`` is the share of steps that
    follow a payment. Addresses that nobody pays share the lowest rank.

    Up to a common factor, a rank is the sum over all chains of payments that
    end at the address, each step weighted by ``damping``. A round adds the
    chains that are one payment longer. It ends when no rank grows by more than
    ``tolerance`` of itself; later rounds then add less each. Addresses that no
    chain of the current length reaches are finished and leave the rounds.
    """
    keep = lambda df: stored(df, "rank")
    roles = keep(_roles(distinct_txs))
    weight = F.sum(F.col("pays") * (F.col("fan") - F.col("paid")))
    nodes = roles.groupBy("address").agg(weight.alias("weight"), F.sum(F.col("pays") * F.col("paid")).alias("change"))
    nodes = keep(nodes.join(_payers(roles), "address", "left").withColumn("node", F.monotonically_increasing_id()))
    txs = keep(roles.select("tx_id").distinct().withColumn("tx", F.monotonically_increasing_id()))
    numbered = keep(roles.join(txs, "tx_id").join(nodes.select("address", "node"), "address").select("tx", "node", "pays", "paid"))
    spends, receipts = numbered.where("pays = 1").select("tx", "node"), numbered.where("paid = 1").select("tx", "node")
    one = F.lit(1.0)
    live = nodes.select("node", F.coalesce("payers", F.lit(0)).alias("payers"), "weight", "change", one.alias("total"), one.alias("added"))
    finished = []
    share = F.when(F.col("weight") > 0, F.col("added") / F.col("weight")).otherwise(0.0)
    while (live.agg(F.max(F.col("added") / F.col("total"))).first()[0] or 0) > tolerance:
        handed = spends.join(live.where("weight > 0").select("node", share.alias("share")), "node").groupBy("tx").agg(
            F.sum("share").alias("share"))
        arrived = receipts.join(handed, "tx").groupBy("node").agg(F.sum("share").alias("arrived"))
        # what an address would hand to itself arrived as well
        others = F.greatest(F.col("arrived") - F.col("change") * share, F.lit(0.0))
        added = F.coalesce(F.when(F.col("payers") > 0, damping * others), F.lit(0.0))
        step = live.join(arrived, "node", "left").select("node", "payers", "weight", "change", "total", added.alias("added"))
        step = keep(step.withColumn("total", F.col("total") + F.col("added")))
        finished.append(step.where("added = 0"))
        live = step.where("added > 0")
    ranked = live.select("node", "payers", "total")
    for part in finished:
        ranked = ranked.unionByName(part.select("node", "payers", "total"))
    whole = ranked.agg(F.sum("total")).first()[0]
    return ranked.join(nodes.select("node", "address"), "node").select(
        "address", F.col("payers").cast("bigint").alias("payers"), (F.col("total") / F.lit(whole)).alias("rank"))
