"""Product levels freed from how generous or harsh their reviewers are.

Every rating is read as the overall mean plus an effect of the product plus
one of the customer, both held near zero. Eliminating the customers leaves
one equation per product, solved by conjugate gradients: each step is a join
and an aggregation of (product, customer) pairs. Customers with a single
review link no products. They enter the diagonal only, which leaves few pairs
to go through at every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.operators.history import one_rating_per_review
from stargaze.sources.storage import stored

#: Largest error of a product's effect, in stars.
TOLERANCE = 1e-5
MAX_STEPS = 500


def adjusted_ratings(df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per product: reviews, their plain mean and the adjusted rating.

    Effects minimise the squared errors plus the squared effects. Each review
    counts once, as last delivered; those without product or customer are left
    out. The row sums of the equations are at least one, so no effect is
    further from the solution than the largest remainder, which must fall below
    ``tolerance``.
    """
    rated = one_rating_per_review(df).where("product_id IS NOT NULL AND customer_id IS NOT NULL")
    pairs = stored(
        rated.groupBy("product_id", "customer_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("star_rating").cast("double").alias("stars")
        ),
        "rated-pairs",
    )
    mean = pairs.agg((F.sum("stars") / F.sum("n")).alias("mean")).first()["mean"] or 0.0
    excess = F.col("stars") - mean * F.col("n")
    customers = pairs.groupBy("customer_id").agg(
        F.sum("n").alias("given"), F.sum(excess).alias("lean"), F.count(F.lit(1)).alias("products")
    )
    # Of known size, so that the planner can tell how to join them at every step.
    joined = stored(pairs.join(customers, "customer_id").withColumn("excess", excess), "linked-pairs")
    own = F.when(F.col("products") == 1, F.col("n") * F.col("n") / (F.col("given") + 1)).otherwise(0.0)
    products = joined.groupBy("product_id").agg(
        F.sum("n").alias("reviews"),
        F.sum("stars").alias("stars"),
        (F.sum(F.col("n") - own) + 1).alias("diagonal"),
        F.sum(F.col("excess") - F.col("n") * F.col("lean") / (F.col("given") + 1)).alias("rest"),
    )
    links = stored(joined.where("products > 1").select("product_id", "customer_id", "n", "given"), "links")
    state = products.withColumns({"effect": F.lit(0.0), "step": F.col("rest") / F.col("diagonal")})
    state = stored(state, "effects")
    power = F.sum(F.col("rest") * F.col("rest") / F.col("diagonal"))
    left = state.agg(F.max(F.abs("rest")).alias("most"), power.alias("power")).first()
    for _ in range(MAX_STEPS):
        if (left["most"] or 0.0) <= tolerance:
            break
        # What a step changes: customers pass on to each product what they give to all.
        passed = (
            links.join(state.select("product_id", "step"), "product_id")
            .groupBy("customer_id").agg((F.sum(F.col("n") * F.col("step")) / (F.first("given") + 1)).alias("passed"))
        )
        shared = links.join(passed, "customer_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("passed")).alias("shared"))
        change = F.col("diagonal") * F.col("step") - F.coalesce("shared", F.lit(0.0))
        moved = stored(state.join(shared, "product_id", "left").withColumn("change", change).drop("shared"), "effects")
        size = left["power"] / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.withColumns(
            {"effect": F.col("effect") + size * F.col("step"), "rest": F.col("rest") - size * F.col("change")}
        ).drop("change")
        now = moved.agg(F.max(F.abs("rest")).alias("most"), power.alias("power")).first()
        turn = now["power"] / left["power"]
        state, left = moved.withColumn("step", F.col("rest") / F.col("diagonal") + turn * F.col("step")), now
    else:
        raise RuntimeError(f"effects are still off by {left['most']} stars after {MAX_STEPS} steps")
    return state.select(
        "product_id", "reviews", (F.col("stars") / F.col("reviews")).alias("mean_rating"), (mean + F.col("effect")).alias("adjusted_rating")
    )
