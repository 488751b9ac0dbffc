"""What an event reaches: load around SYN floods, VMs behind a host or switch, and VMs exposed by an attack."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeutil import clock_hour, floor_to
from fleetlens.operators.common import top_k, with_previous
from fleetlens.operators.meters import CPU_METER, filter_meter
from fleetlens.session import checkpoint


def attacks_on_vms(alerts: DataFrame, macs: DataFrame, gap: dt.timedelta = dt.timedelta(seconds=60)) -> DataFrame:
    """(resource_id, attack_start, attack_end, alert_count, source_count): runs of alerts with at most ``gap`` between them.

    ``alerts`` have the interface address they went to, and ``macs`` names each
    address's VM. Alerts of a VM are ordered by the minute; where a minute
    begins within an attack, its start is carried over.
    """
    hits = alerts.withColumn("mac", F.lower("dst_mac")).join(macs.select("mac", "resource_id"), "mac")
    hits = hits.select("resource_id", "ts", "packet_id", "src_ip")
    minute = floor_to("ts", "1 minute")
    rows = with_previous(hits, ["resource_id"], ["ts", "packet_id"], [], minute)
    quiet = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    new = F.col("prev_ts").isNull() | (quiet > gap // dt.timedelta(microseconds=1))
    rows = rows.select("resource_id", "ts", "packet_id", "src_ip", minute.alias("minute"), F.when(new, F.col("ts")).alias("start"))
    earlier = Window.partitionBy("resource_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("resource_id", "minute").agg(F.max("start").alias("start")).select(
        "resource_id", "minute", F.max("start").over(earlier).alias("carried"))
    so_far = F.max("start").over(Window.partitionBy("resource_id", "minute").orderBy("ts", "packet_id"))
    return (rows.withColumn("so_far", so_far).join(carried, ["resource_id", "minute"])
            .groupBy("resource_id", F.coalesce("so_far", "carried").alias("attack_start"))
            .agg(F.max("ts").alias("attack_end"), F.count(F.lit(1)).alias("alert_count"), F.count_distinct("src_ip").alias("source_count")))


def load_around(attacks: DataFrame, samples: DataFrame, meter: str = CPU_METER) -> DataFrame:
    """``attacks`` with cpu_before and cpu_after: the VM's mean load in the hours before and after each start.

    Both include the start itself. NULL readings count as 0, and a mean without samples is NULL.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    start = F.col("attack_start")
    near = attacks.select("resource_id", "attack_start", F.explode(F.sequence(
        clock_hour(start - hour), clock_hour(start + hour), hour)).alias("hour"))
    read = filter_meter(samples, meter).select("resource_id", "timestamp", clock_hour("timestamp").alias("hour"),
                                               F.coalesce("counter_volume", F.lit(0.0)).alias("load"))
    mean = lambda low, high: F.avg(F.when(F.col("timestamp").between(low, high), F.col("load")))
    means = near.join(read, ["resource_id", "hour"]).groupBy("resource_id", "attack_start").agg(
        mean(start - hour, start).alias("cpu_before"), mean(start, start + hour).alias("cpu_after"))
    return attacks.join(means, ["resource_id", "attack_start"], "left")


def device_dependents(flows: DataFrame, vm_info: DataFrame, macs: DataFrame, vms: DataFrame) -> DataFrame:
    """(device_type, device, resource_id): the host that each VM runs on, and the switches that saw its traffic in ``flows``."""
    hosts = vms.select("resource_id").join(vm_info, "resource_id").where(F.col("hostname").isNotNull()).select(
        F.lit("host").alias("device_type"), F.lower(F.trim("hostname")).alias("device"), "resource_id")
    seen = flows.select("switch_id", F.explode(F.array(F.lower("src_mac"), F.lower("dst_mac"))).alias("mac")).distinct()
    switches = seen.join(macs, "mac").select(F.lit("switch").alias("device_type"), F.col("switch_id").alias("device"), "resource_id")
    return hosts.unionByName(switches.distinct())


def maintenance_impact(dependents: DataFrame, edges: DataFrame, vm_info: DataFrame, vms: DataFrame, hubs: int = 8) -> DataFrame:
    """(device_type, device, vm_count, project_count, peer_count) of every device that VMs depend on.

    Peers exchange traffic with a dependent VM without depending on the device
    themselves. ``vm_info`` and ``vms`` have one row per VM.

    A VM that talks to much of the fleet through most switches would pair each
    of these with all its peers. So the ``hubs`` VMs with the most such pairs
    are never paired: every VM knows as bits which hubs it talks to, every device
    which ones depend on it, and VMs are counted by their bits. There are at most
    2 ** ``hubs`` combinations. The peers of all other VMs are listed.
    """
    device = ["device_type", "device"]
    a, b = (vms.select(F.col("id").alias(end), F.col("resource_id").alias(f"{end}_vm")) for end in ("src", "dst"))
    links = checkpoint(edges.join(a, "src").join(b, "dst").select(F.inline(F.array(
        F.struct(F.col("src_vm").alias("resource_id"), F.col("dst_vm").alias("peer")),
        F.struct(F.col("dst_vm").alias("resource_id"), F.col("src_vm").alias("peer"))))).distinct())
    pairs = dependents.groupBy("resource_id").agg(F.count(F.lit(1)).alias("devices")).join(
        links.groupBy("resource_id").agg(F.count(F.lit(1)).alias("peers")), "resource_id")
    busiest = top_k(pairs, [F.desc(F.col("devices") * F.col("peers")), F.asc("resource_id")], hubs)
    hub = F.broadcast(checkpoint(busiest.select("resource_id", F.pow(F.lit(2), F.col("rank") - 1).cast("long").alias("bit"))))

    near = checkpoint(links.join(hub, "resource_id").groupBy(F.col("peer").alias("resource_id")).agg(F.bit_or("bit").alias("near")))
    own = checkpoint(dependents.join(vm_info.select("resource_id", "project"), "resource_id", "left").join(hub, "resource_id", "left")
                     .groupBy(*device).agg(F.count(F.lit(1)).alias("vm_count"), F.count_distinct("project").alias("project_count"),
                                           F.coalesce(F.bit_or("bit"), F.lit(0)).alias("hubs")))
    by_hub = F.col("hubs").bitwiseAND(F.coalesce("near", F.lit(0))) != 0
    alike = near.groupBy("near").agg(F.count(F.lit(1)).alias("vms"))
    of_hubs = own.select("hubs").distinct().join(F.broadcast(alike), by_hub).groupBy("hubs").agg(F.sum("vms").alias("of_hubs"))

    listed = dependents.join(hub, "resource_id", "left_anti").join(links, "resource_id").select(
        *device, F.col("peer").alias("resource_id"), F.lit(False).alias("depends"))
    known = listed.unionByName(dependents.select(*device, "resource_id", F.lit(True).alias("depends"))).groupBy(
        *device, "resource_id").agg(F.max("depends").alias("depends"))
    # The hubs' peers include dependent VMs, which are no peers, and lack those that only other VMs talk to.
    change = known.join(near, "resource_id", "left").join(own.select(*device, "hubs"), device).groupBy(*device).agg(
        (F.count_if(~F.col("depends") & ~by_hub) - F.count_if(F.col("depends") & by_hub)).alias("change"))
    return own.join(of_hubs, "hubs", "left").join(change, device).select(
        *device, "vm_count", "project_count", (F.coalesce("of_hubs", F.lit(0)) + F.col("change")).alias("peer_count"))


def exposure(hits: DataFrame, flows: DataFrame, macs: DataFrame) -> DataFrame:
    """(resource_id, exposed_at, first_hit): the earliest time from which each VM may be under an attacker's control.

    ``hits`` (mac, ts) expose a VM themselves. Every flow from an exposed VM
    exposes the VM it leads to, from the flow's time on. Each step follows only
    the VMs that the one before found exposed earlier, until there are none.
    """
    owner = macs.select("mac", "resource_id")
    struck = checkpoint(hits.join(owner, "mac").groupBy("resource_id").agg(F.min("ts").alias("first_hit")))
    ends = flows.select(F.lower("src_mac").alias("src_mac"), F.lower("dst_mac").alias("dst_mac"), "timestamp").distinct()
    links = checkpoint(ends.join(owner.toDF("src_mac", "src"), "src_mac").join(owner.toDF("dst_mac", "dst"), "dst_mac")
                       .where(F.col("src") != F.col("dst")).select("src", "dst", "timestamp").distinct())
    found = struck.select("resource_id", F.col("first_hit").alias("exposed_at"), F.lit(True).alias("changed"))
    while True:
        reached = (found.where("changed").join(links, (F.col("src") == F.col("resource_id")) & (F.col("timestamp") >= F.col("exposed_at")))
                   .groupBy(F.col("dst").alias("resource_id")).agg(F.min("timestamp").alias("reached_at")))
        at = F.least("exposed_at", "reached_at")
        found = checkpoint(found.drop("changed").join(reached, "resource_id", "full_outer").select(
            "resource_id", at.alias("exposed_at"), (~at.eqNullSafe(F.col("exposed_at"))).alias("changed")))
        if found.where("changed").isEmpty():
            return found.drop("changed").join(struck, "resource_id", "left")
