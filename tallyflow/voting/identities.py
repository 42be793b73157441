"""Identity resolution: one user per account and one voter per person, created on first sign-in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    lower,
    posexplode,
    sha2,
    to_json,
    trim,
)

from tallyflow.functions.text import null_if_empty
from tallyflow.operators.frames import create_literal_df
from tallyflow.operators.graph import connected_components
from tallyflow.operators.groups import first_per_key
from tallyflow.operators.merge import unseen
from tallyflow.operators.ordered import OrderedGroups, group_min
from tallyflow.operators.skew import salted_join
from tallyflow.storage.tables import BatchTable
from tallyflow.storage.workspace import materialize

ACCOUNT_KEY = ("auth_provider", "auth_provider_id")

_SIGNUP_ORDER = ("created_at", "user_id")
_USER_SCHEMA = """
    user_id string, auth_provider string, auth_provider_id string, email string, phone string,
    created_at timestamp"""
_VOTER_SCHEMA = """
    voter_id string, user_id string, identity_hash string, created_at timestamp,
    created_by_attempt string"""


def get_first_signups(signups: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each verified person's first sign-in, which determines their permanent `voter_id`."""
    verified = signups.filter(col("identity_hash").isNotNull())
    projected = verified.select(
        "identity_hash", "voter_id", *_SIGNUP_ORDER, *extra_columns
    )
    return first_per_key(projected, ["identity_hash"], _SIGNUP_ORDER)


def get_voter_ids(signups: DataFrame) -> DataFrame:
    """Return the distinct IDs of eligible voters."""
    return get_first_signups(signups).select("voter_id").distinct()


def build_pseudonymous_register(signups: DataFrame, salt: str) -> DataFrame:
    """Build a voter register keyed by a salted identity hash, with no identifying columns."""
    # Pass the salt as a data row, not a literal, to keep it out of query plans and event logs.
    salt_subquery = create_literal_df(
        signups.sparkSession, [(salt,)], "salt string"
    ).scalar()
    salted_identity = concat(salt_subquery, lit(":"), "identity_hash")
    return get_first_signups(signups).select(
        sha2(salted_identity, 256).alias("pseudonym"),
        "voter_id",
        col("created_at").alias("registered_at"),
    )


class IdentityRegistry:
    """Persistent user and voter tables. Both are append-only, so IDs remain stable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.users = BatchTable(spark, f"{folder}/users", _USER_SCHEMA)
        self.voters = BatchTable(spark, f"{folder}/voters", _VOTER_SCHEMA)

    def enrol(self, signups: DataFrame) -> None:
        """Insert the users and voters from these sign-ins that do not exist yet."""
        accounts = first_per_key(
            signups.select(*self.users.schema.names), ACCOUNT_KEY, _SIGNUP_ORDER
        )
        self.users.append(unseen(accounts, self.users.read(), ACCOUNT_KEY))

        new_voters = unseen(
            get_first_signups(signups, *ACCOUNT_KEY),
            self.voters.read(),
            ["identity_hash"],
        )
        new_voters = new_voters.withColumnRenamed("user_id", "created_by_attempt")
        self.voters.append(self._with_user(new_voters, "identity_hash", signups))

    def resolve(self, signups: DataFrame) -> DataFrame:
        """Return the user and voter for each enrolled sign-in, and whether it created them."""
        attempt_id = col("attempt_id")
        attempts = signups.select(
            col("user_id").alias("attempt_id"), *ACCOUNT_KEY, "identity_hash"
        )
        voters = self.voters.read().select(
            "identity_hash", "voter_id", "created_by_attempt"
        )
        resolved = self._with_user(attempts.distinct(), "attempt_id", signups)
        resolved = salted_join(
            resolved, voters, ["identity_hash"], "attempt_id", "left", sized_by=signups
        )
        return resolved.select(
            attempt_id,
            "user_id",
            (attempt_id == col("user_id")).alias("new_user"),
            "voter_id",
            attempt_id.eqNullSafe(col("created_by_attempt")).alias("new_voter"),
        )

    def _with_user(
        self, df: DataFrame, row_id_col: str, signups: DataFrame
    ) -> DataFrame:
        user_ids = self.users.read().select(*ACCOUNT_KEY, "user_id")
        return salted_join(df, user_ids, ACCOUNT_KEY, row_id_col, sized_by=signups)


def cluster_linked_accounts(signups: DataFrame) -> DataFrame:
    """Assign each account to a cluster of accounts linked by a shared identity, phone or email.

    Links are transitive. Accounts that share a value are connected to the minimum account rather
    than pairwise, so the edge count stays linear even for a value shared by millions.
    """
    keyed_signups = signups.withColumn("account", to_json(array(*ACCOUNT_KEY)))
    identifiers = array("identity_hash", "phone", lower(trim("email")))
    match_keys = keyed_signups.select(
        "account", posexplode(identifiers).alias("kind", "value")
    )
    match_keys = match_keys.filter(col("value") != "")
    key_groups = OrderedGroups(["kind", "value"], ["account"], sized_by=match_keys)
    edges = key_groups.scan(
        key_groups.without_copies(match_keys), anchor=group_min(col("account"))
    )
    components = connected_components(edges.select("account", "anchor").toDF("a", "b"))

    account_identities = keyed_signups.groupBy(
        "account", *ACCOUNT_KEY, null_if_empty("identity_hash").alias("identity")
    ).agg(F.min("user_id").alias("user_id"))
    members = materialize(
        account_identities.join(
            components.toDF("account", "component"), "account", "left"
        ).withColumn("component", coalesce("component", "account"))
    )
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count_distinct("account").alias("accounts"),
        count_distinct("identity").alias("identities"),
    )
    accounts = members.select("account", *ACCOUNT_KEY, "component").distinct()
    labelled = salted_join(
        accounts, clusters, ["component"], "account", sized_by=members
    )
    return labelled.drop("account", "component")
