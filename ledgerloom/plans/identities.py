"""Names and numbers behind the identity tokens that loans carry.

Loans name their parties by tokens of an identity service. Its export answers for all
loans at once, so no loan waits for a call of its own. Blank tokens never enter the join;
one guarantor's token may stand on very many loans and is left to Spark's skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import read_table

ROLES = ("borrower", "co_borrower")


def party_details(loans: DataFrame, identities: DataFrame, service: DataFrame) -> DataFrame:
    """One row per loan with the name and number of each party, empty where its token is blank or unknown.

    White space around a token is ignored, its case is not. Should the service know a token
    twice, the greatest (name, number) counts.
    """
    tokens = F.array(*[F.struct(F.lit(role).alias("role"), F.trim(f"{role}_token").alias("token")) for role in ROLES])
    named = identities.select("loan_id", F.inline(tokens)).where("token <> ''")
    plain = {name: F.coalesce(F.trim(name), F.lit("")).alias(name) for name in ("holder_name", "id_number")}
    known = service.select("token", F.struct(*plain.values()).alias("details"))
    found = named.join(known, "token").groupBy("loan_id").agg(
        *[F.max(F.when(F.col("role") == role, F.col("details"))).alias(role) for role in ROLES])
    details = [F.coalesce(f"{role}.{field}", F.lit("")).alias(f"{role}_{name}")
               for role in ROLES for field, name in (("holder_name", "name"), ("id_number", "id_number"))]
    return loans.select("loan_id").join(found, "loan_id", "left").select("loan_id", *details)


def run_resolve_identity_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    loans, identities, service = (read_table(spark, tables_dir, name) for name in ("disbursements", "loan_identities", "identity_tokens"))
    return party_details(loans, identities, service)
