"""Adoption reports over distinct ``(publisher, third_party_domain, feature)`` triples.

Counts of distinct third parties or publishers are plain aggregates over the
already-distinct triples, so each report is one hash aggregation with a
map-side partial step before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# The wide adoption tables: (feature value, output column), in their published order.
# Two columns appear twice in that list (runAdAuction, fencedFrameJs) and are emitted
# once; two column names measure the same feature (the getHighEntropyValues pair).
WIDE_COLUMNS = [
    ("runAdAuction", "runAdAuction"),
    ("navigator.userAgentData.getHighEntropyValues", "navigator_userAgentData_getHighEntropyValues"),
    ("fencedFrameJs", "fencedFrameJs"),
    ("attribution-reporting-eligible", "attribution_reporting_eligible"),
    ("attribution-reporting-register-source", "attribution_reporting_register_source"),
    ("navigator.credentials.get", "navigator_credentials_get"),
    ("IdentityProvider.getUserInfo", "IdentityProvider_getUserInfo"),
    ("IdentityProvider.close", "IdentityProvider_close"),
    ("navigator.login.setStatus", "navigator_login_setStatus"),
    ("fencedFrameJs", "fencedFrameJs"),
    ("FencedFrameConfig.setSharedStorageContext", "FencedFrameConfig_setSharedStorageContext"),
    ("window.fence.getNestedConfigs", "window_fence_getNestedConfigs"),
    ("window.fence.reportEvent", "window_fence_reportEvent"),
    ("window.fence.setReportEventDataForAutomaticBeacons", "window_fence_setReportEventDataForAutomaticBeacons"),
    ("fenced-frame", "fenced_frame"),
    ("document.interestCohort", "document_interestCohort"),
    ("privateAggregation.contributeToHistogram", "privateAggregation_contributeToHistogram"),
    ("privateAggregation.contributeToHistogramOnEvent", "privateAggregation_contributeToHistogramOnEvent"),
    ("privateAggregation.enableDebugMode", "privateAggregation_enableDebugMode"),
    ("document.hasPrivateToken", "document_hasPrivateToken"),
    ("document.hasRedemptionRecord", "document_hasRedemptionRecord"),
    ("sec-private-state-token", "sec_private_state_token"),
    ("sec-redemption-record", "sec_redemption_record"),
    ("joinAdInterestGroup", "joinAdInterestGroup"),
    ("leaveAdInterestGroup", "leaveAdInterestGroup"),
    ("updateAdInterestGroups", "updateAdInterestGroups"),
    ("clearOriginJoinedAdInterestGroups", "clearOriginJoinedAdInterestGroups"),
    ("runAdAuction", "runAdAuction"),
    ("generateBid", "generateBid"),
    ("scoreAd", "scoreAd"),
    ("reportWin", "reportWin"),
    ("reportResult", "reportResult"),
    ("window.sharedStorage.append", "window_sharedStorage_append"),
    ("window.sharedStorage.clear", "window_sharedStorage_clear"),
    ("window.sharedStorage.delete", "window_sharedStorage_delete"),
    ("window.sharedStorage.set", "window_sharedStorage_set"),
    ("window.sharedStorage.run", "window_sharedStorage_run"),
    ("window.sharedStorage.selectURL", "window_sharedStorage_selectURL"),
    ("window.sharedStorage.worklet.addModule", "window_sharedStorage_worklet_addModule"),
    ("document.hasStorageAccess", "document_hasStorageAccess"),
    ("document.hasUnpartitionedCookieAccess", "document_hasUnpartitionedCookieAccess"),
    ("document.requestStorageAccess", "document_requestStorageAccess"),
    ("document.requestStorageAccessFor", "document_requestStorageAccessFor"),
    ("document.browsingTopics-false", "document_browsingTopics_false"),
    ("document.browsingTopics-true", "document_browsingTopics_true"),
    ("sec-browsing-topics-false", "sec_browsing_topics_false"),
    ("sec-browsing-topics-true", "sec_browsing_topics_true"),
    ("navigator.userAgentData.getHighEntropyValues", "navigator_UAData_getHighEntropyValues"),
    ("Sec-CH-Bitness", "Sec_CH_Bitness"),
    ("Sec-CH-Device-Memory", "Sec_CH_Device_Memory"),
    ("Sec-CH-Downlink", "Sec_CH_Downlink"),
    ("Sec-CH-DPR", "Sec_CH_DPR"),
    ("Sec-CH-ECT", "Sec_CH_ECT"),
    ("Sec-CH-Forced-Colors", "Sec_CH_Forced_Colors"),
    ("Sec-CH-Height", "Sec_CH_Height"),
    ("Sec-CH-Lang", "Sec_CH_Lang"),
    ("Sec-CH-Partitioned-Cookies", "Sec_CH_Partitioned_Cookies"),
    ("Sec-CH-Prefers-Color-Scheme", "Sec_CH_Prefers_Color_Scheme"),
    ("Sec-CH-Prefers-Contrast", "Sec_CH_Prefers_Contrast"),
    ("Sec-CH-Prefers-Reduced-Data", "Sec_CH_Prefers_Reduced_Data"),
    ("Sec-CH-Prefers-Reduced-Motion", "Sec_CH_Prefers_Reduced_Motion"),
    ("Sec-CH-Prefers-Reduced-Transparency", "Sec_CH_Prefers_Reduced_Transparency"),
    ("Sec-CH-RTT", "Sec_CH_RTT"),
    ("Sec-CH-Save-Data", "Sec_CH_Save_Data"),
    ("Sec-CH-UA", "Sec_CH_UA"),
    ("Sec-CH-UA-*", "Sec_CH_UA_star"),
    ("Sec-CH-UA-Arch", "Sec_CH_UA_Arch"),
    ("Sec-CH-UA-Bitness", "Sec_CH_UA_Bitness"),
    ("Sec-CH-UA-Browser", "Sec_CH_UA_Browser"),
    ("Sec-CH-UA-Form-Factor", "Sec_CH_UA_Form_Factor"),
    ("Sec-CH-UA-Full", "Sec_CH_UA_Full"),
    ("Sec-CH-UA-Full-Version", "Sec_CH_UA_Full_Version"),
    ("Sec-CH-UA-Full-Version-List", "Sec_CH_UA_Full_Version_List"),
    ("Sec-CH-UA-Mobile", "Sec_CH_UA_Mobile"),
    ("Sec-CH-UA-Model", "Sec_CH_UA_Model"),
    ("Sec-CH-UA-Platform", "Sec_CH_UA_Platform"),
    ("Sec-CH-UA-Platform-Version", "Sec_CH_UA_Platform_Version"),
    ("Sec-CH-UA-Platform-WoW64", "Sec_CH_UA_Platform_WoW64"),
    ("Sec-CH-UA-Reduced", "Sec_CH_UA_Reduced"),
    ("Sec-CH-UA-UA", "Sec_CH_UA_UA"),
    ("Sec-CH-UA-WoW64", "Sec_CH_UA_WoW64"),
    ("Sec-CH-Viewport-Height", "Sec_CH_Viewport_Height"),
    ("Sec-CH-Viewport-Width", "Sec_CH_Viewport_Width"),
]


def wide_columns() -> list[tuple[str, str]]:
    """The wide-table columns, each output name once (first occurrence kept)."""
    seen, out = set(), []
    for feature, column in WIDE_COLUMNS:
        if column not in seen:
            seen.add(column)
            out.append((feature, column))
    return out


def wide_features() -> list[str]:
    return sorted({f for f, _ in WIDE_COLUMNS})


def feature_counts_by_publisher(features: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """``(dims..., publisher, feature, third_party_count)``; NULL publisher is a group."""
    dims = dims or []
    return (features.groupBy(*dims, "publisher", "feature")
            .agg(F.count_distinct("third_party_domain").alias("third_party_count")))


def feature_counts_by_third_party(features: DataFrame) -> DataFrame:
    """``(third_party_domain, feature, publisher_count)``; NULL publishers not counted."""
    return (features.groupBy("third_party_domain", "feature")
            .agg(F.count_distinct("publisher").alias("publisher_count")))


def sql_text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pivot(long: DataFrame, key: str, measure: str) -> DataFrame:
    # One SQL expression per wide column: a single call each while the plan is
    # built, where composing Column objects takes several per column.
    cols = [F.expr(f"CAST(sum(CASE WHEN feature = {sql_text(feature)} THEN {measure} ELSE 0 END) AS BIGINT)"
                   f" AS `{column}`") for feature, column in wide_columns()]
    return long.groupBy(key).agg(*cols)


def adoption_by_publisher(features: DataFrame) -> DataFrame:
    """Wide table: one row per publisher, one column per feature with the number of
    distinct third parties using it there (0 when none)."""
    return _pivot(feature_counts_by_publisher(features), "publisher", "third_party_count")


def adoption_by_third_party(features: DataFrame) -> DataFrame:
    """Wide table: one row per third party, one column per feature with the number of
    distinct publishers on which it uses it."""
    return _pivot(feature_counts_by_third_party(features), "third_party_domain", "publisher_count")


def feature_prevalence(features: DataFrame) -> DataFrame:
    pub = F.col("publisher")
    return (features.groupBy("feature")
            .agg(F.count_distinct(pub).alias("publishers"),
                 F.count_distinct("third_party_domain").alias("third_parties"),
                 F.count_distinct(F.when(pub.isNotNull(), F.struct(pub, F.col("third_party_domain"))))
                 .alias("pairs")))


def reach_by(features: DataFrame, dims: list[str]) -> DataFrame:
    """Per ``dims`` and feature: distinct non-NULL publishers and distinct third parties."""
    return (features.groupBy(*dims, "feature")
            .agg(F.count_distinct("publisher").alias("publishers"),
                 F.count_distinct("third_party_domain").alias("third_parties")))


def top_third_parties_by_feature(counts_by_third_party: DataFrame, k: int = 10) -> DataFrame:
    """Per feature, the ``k`` third parties on the most publishers (ties by name).

    The window sorts within each feature; a group's sort spills to disk if large,
    and only its top ``k`` leave the task (Spark plans a per-partition group limit
    before the shuffle when it can).
    """
    w = Window.partitionBy("feature").orderBy(F.desc("publisher_count"), F.asc("third_party_domain"))
    return (counts_by_third_party.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("feature", F.col("position").cast("int").alias("position"),
                    "third_party_domain", "publisher_count"))


def third_party_reach(features: DataFrame) -> DataFrame:
    total = features.select(F.count_distinct("publisher")).scalar()
    return (features.groupBy("third_party_domain")
            .agg(F.count_distinct("publisher").alias("publishers"),
                 F.count_distinct("feature").alias("features"))
            .withColumn("share", F.try_divide(F.col("publishers").cast("double"), total.cast("double"))))


def publisher_third_party_counts(features: DataFrame) -> DataFrame:
    return (features.groupBy("publisher")
            .agg(F.count_distinct("third_party_domain").alias("third_parties"),
                 F.count_distinct("feature").alias("features")))


def feature_cooccurrence(features: DataFrame) -> DataFrame:
    """Unordered feature pairs used by one third party on one publisher.

    A self-join on (publisher, third party): each group holds at most one row per
    feature name, so it pairs at most the feature vocabulary with itself, whatever
    the crawl size.
    """
    f = features.where(F.col("publisher").isNotNull()).select("publisher", "third_party_domain", "feature")
    a = f.select("publisher", "third_party_domain", F.col("feature").alias("feature_a"))
    b = f.select("publisher", "third_party_domain", F.col("feature").alias("feature_b"))
    pairs = a.join(b, ["publisher", "third_party_domain"]).where(F.col("feature_a") < F.col("feature_b"))
    return (pairs.groupBy("feature_a", "feature_b")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("publisher").alias("publishers")))


def client_feature_gap(features_by_client: DataFrame) -> DataFrame:
    """``(third_party_domain, feature, seen_on)`` with seen_on desktop, mobile or both."""
    agg = (features_by_client.groupBy("third_party_domain", "feature")
           .agg(F.max((F.col("client") == "desktop").cast("int")).alias("d"),
                F.max((F.col("client") == "mobile").cast("int")).alias("m")))
    return agg.select("third_party_domain", "feature",
                      F.when((F.col("d") == 1) & (F.col("m") == 1), "both")
                      .when(F.col("d") == 1, "desktop").otherwise("mobile").alias("seen_on"))


def unmapped_features(features: DataFrame) -> DataFrame:
    """Features with no column in the wide tables, with their reach."""
    known = wide_features()
    return (features.where(~F.col("feature").isin(*known))
            .groupBy("feature")
            .agg(F.count_distinct("third_party_domain").alias("third_parties"),
                 F.count_distinct("publisher").alias("publishers")))


# Relative standard deviation for HyperLogLog++: keeps errors well inside 2% (and
# exact-or-nearly for small counts, where it switches to linear counting).
APPROX_RSD = 0.005


def approx_feature_reach(features_rows: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct publishers and third parties per feature; accepts the
    undeduplicated feature rows, since a sketch needs no prior DISTINCT."""
    return (features_rows.groupBy("feature")
            .agg(F.approx_count_distinct("publisher", rsd).alias("publishers"),
                 F.approx_count_distinct("third_party_domain", rsd).alias("third_parties")))


def feature_count_quantiles(counts_by_publisher: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p25/p50/p75/p99 of third_party_count per feature over publishers."""
    q = F.percentile_approx("third_party_count", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (counts_by_publisher.where(F.col("publisher").isNotNull())
            .groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("feature", "n", *[F.col("q")[i].cast("long").alias(name)
                                      for i, name in enumerate(["p25", "p50", "p75", "p99"])]))


def adoption_changes(panel: DataFrame, features: DataFrame, dates: DataFrame) -> DataFrame:
    """Per client, date and feature: sites that took it up, kept it or gave it up since the date before.

    ``dates`` has the (client, date) of all crawls, ``panel`` the (client, date, site) that were
    measured, and ``features`` the (client, date, site, feature) in use. Only sites measured on both
    dates are compared."""
    before = F.lag("date").over(Window.partitionBy("client").orderBy("date"))
    steps = F.broadcast(dates.distinct().withColumn("previous_date", before).where("previous_date IS NOT NULL"))
    earlier = panel.distinct().withColumnRenamed("date", "previous_date")
    both = panel.distinct().join(steps, ["client", "date"]).join(earlier, ["client", "previous_date", "site"])
    sizes = both.groupBy("client", "date").agg(F.count(F.lit(1)).alias("panel"))
    # A site's use counts towards the step that ends on its date and the one that begins there.
    now = features.distinct().join(steps, ["client", "date"]).withColumn("later", F.lit(True))
    then = (features.distinct().withColumnRenamed("date", "previous_date").join(steps, ["client", "previous_date"])
            .withColumn("later", F.lit(False)))
    used = (now.unionByName(then).join(both, ["client", "date", "previous_date", "site"], "left_semi")
            .groupBy("client", "date", "previous_date", "site", "feature")
            .agg(F.bool_or("later").alias("later"), F.bool_or(~F.col("later")).alias("sooner")))
    counts = used.groupBy("client", "date", "previous_date", "feature").agg(
        F.count_if(F.col("later") & F.col("sooner")).alias("kept"), F.count_if(~F.col("sooner")).alias("started"),
        F.count_if(~F.col("later")).alias("stopped"))
    return counts.join(F.broadcast(sizes), ["client", "date"]).select(
        "client", "date", "feature", "previous_date", "panel", "kept", "started", "stopped")
