"""Resolution of identity tokens through a caller-supplied resolver.

The resolver is a function from a pandas Series of tokens to a Series of
details (empty text when unknown). It runs on executors over the distinct
non-blank tokens only, each token once, in Arrow batches; the results are
joined back, so blank tokens and tokens the resolver does not know give ''.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ship_package

Resolver = Callable[[pd.Series], pd.Series]


def resolve_tokens(df: DataFrame, token_col: str, resolver: Resolver, out_col: str = "resolved") -> DataFrame:
    ship_package(df.sparkSession)
    tokens = df.select(F.trim(F.col(token_col)).alias("_token")).where(
        F.col("_token").isNotNull() & (F.col("_token") != "")
    ).distinct()

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            details = resolver(pdf["_token"]).fillna("").astype(str)
            yield pd.DataFrame({"_token": pdf["_token"], out_col: details.values})

    resolved = tokens.mapInPandas(resolve, f"_token string, {out_col} string")
    joined = df.join(resolved, F.trim(F.col(token_col)) == F.col("_token"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(""))).drop("_token")
