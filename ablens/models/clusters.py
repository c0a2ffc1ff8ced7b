"""Customer segmentation by purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    floor,
    isnotnull,
    lit,
    log,
    sqrt,
    to_date,
    unix_date,
    when,
)

from ablens.functions.measures import from_cents, to_cents
from ablens.functions.stats import sample_variance
from ablens.plans.scratch import materialize

# Grid cell width in standard deviations. Customers in the same cell form one weighted training point.
_GRID_STEP = 0.1


def cluster_customers(
    orders: DataFrame, num_clusters: int = 5, seed: int = 25, max_iter: int = 50
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, using timestamped rows with a positive amount.

    K-means runs on standardised log frequency, log average amount and idle days. It trains on a weighted
    grid of these features, so an iteration costs the same for a billion customers as for a million. Each
    customer is then assigned to the centroid nearest to their exact feature vector.

    Returns ``customer_id, row_count, avg_amount, idle_days, cluster_no``.
    """
    timestamped_cents = when(isnotnull("ordered_at"), to_cents())
    customers = materialize(
        orders.filter(isnotnull("customer_id") & (to_cents() > 0))
        .groupBy("customer_id")
        .agg(
            count(timestamped_cents).alias("row_count"),
            from_cents(avg(timestamped_cents)).alias("avg_amount"),
            unix_date(to_date(F.max("ordered_at"))).alias("last_day"),
        )
        .filter("row_count > 0")
    )
    features = {
        "frequency": log("row_count"),
        "ticket": log("avg_amount"),
        "idleness": -F.col("last_day"),
    }
    stats = customers.select(
        F.max("last_day").alias("last_day"),
        *[
            array(avg(col), sqrt(sample_variance(col))).alias(name)
            for name, col in features.items()
        ],
    ).first()
    columns = [
        "customer_id",
        "row_count",
        "avg_amount",
        (lit(stats.last_day) - F.col("last_day")).alias("idle_days"),
    ]
    standardised = {
        name: (col - stats[name][0]) / stats[name][1]
        for name, col in features.items()
        if stats[name][1]
    }
    if not standardised:
        return customers.select(*columns, lit(0).alias("cluster_no"))

    points = customers.withColumns(standardised)
    grid = points.groupBy(
        *[floor(F.col(name) / _GRID_STEP) for name in standardised]
    ).agg(count("*").alias("buyers"), *[avg(name).alias(name) for name in standardised])
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=max_iter, tol=0.01, weightCol="buyers"
    )
    model = kmeans.fit(
        materialize(assembler.transform(grid).select("features", "buyers"))
    )
    return model.transform(assembler.transform(points)).select(
        *columns, F.col("prediction").alias("cluster_no")
    )
