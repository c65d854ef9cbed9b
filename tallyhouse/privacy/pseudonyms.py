"""Registry of erased users. Only pseudonyms are stored, so matching an id requires the secret."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.settings import DEFAULT_ERASURE_SECRET
from tallyhouse.storage.warehouse import AUDIT, Warehouse

# Session config key for the secret that is hashed with each id. The secret is never written to the warehouse.
SECRET_SETTING = "spark.tallyhouse.erasure.secret"
# Key in a table's progress metadata that counts masking-only writes.
MASKINGS = "maskings"
# Prefix shared by all pseudonyms.
PSEUDONYM_PREFIX = "erased-"

# Extracts the candidate fields of a rejected CSV line, even if its quoting is malformed.
_LINE_FIELDS_EXPR = """concat(
    split(line, '[,"]'),
    transform(regexp_extract_all(line, '"([^"]*+(?:""[^"]*+)*+)"'), field -> replace(field, '""', '"')))"""


def find_pii_column(df: DataFrame) -> str | None:
    """Return the column that can identify a user, if any: ``user_id``, or else a rejected record's raw ``line``."""
    return next((name for name in ("user_id", "line") if name in df.columns), None)


class PseudonymRegistry:
    """Registry of the pseudonyms issued for a warehouse, stored in ``audit.pseudonyms``."""

    def __init__(self, warehouse: Warehouse):
        self._register = warehouse.table(AUDIT, "pseudonyms")
        self._secret = warehouse.spark.conf.get(SECRET_SETTING, DEFAULT_ERASURE_SECRET)
        self._seal = {
            "secret_digest": hashlib.sha512(self._secret.encode()).hexdigest()
        }

    def of(self, user_id: Column) -> Column:
        """Compute the pseudonym for an id, whether or not it is registered."""
        return F.concat(
            F.lit(PSEUDONYM_PREFIX), F.sha2(F.concat(F.lit(self._secret), user_id), 256)
        )

    def registered(self) -> DataFrame:
        """Return each registered ``pseudonym``. Raise if the secret has changed, since no erased id would match."""
        pseudonyms_df = self._register.read()
        if self._register.progress != self._seal:
            raise ValueError(
                f"{SECRET_SETTING} differs from the one that this warehouse's users were erased with"
            )
        return pseudonyms_df

    def register(self, users_df: DataFrame) -> None:
        """Register a pseudonym for each ``user_id``, skipping ids that are already pseudonyms."""
        candidates_df = users_df.withColumn("pseudonym", self.of(F.col("user_id")))
        existing_df = (
            self.registered()
            if self._register.exists()
            else candidates_df.select("pseudonym").limit(0)
        )
        all_pseudonyms_df = existing_df.union(candidates_df.select("pseudonym")).toDF(
            "user_id"
        )
        new_df = candidates_df.join(all_pseudonyms_df, "user_id", "left_anti").select(
            "pseudonym"
        )
        self._register.replace(existing_df.union(new_df).distinct(), self._seal)

    def mask(self, df: DataFrame, exact: bool = False) -> DataFrame:
        """Replace each erased id, and each rejected line containing one as a field, with its pseudonym.

        Unless ``exact`` is set, matching ignores leading and trailing spaces, since staging would trim them.
        """
        if not self._register.exists() or not (pii_col := find_pii_column(df)):
            return df
        return (
            self._matched(df, exact)
            .withColumn(pii_col, F.coalesce("pseudonym", pii_col))
            .select(df.columns)
        )

    def exposed(self, df: DataFrame, exact: bool = False) -> DataFrame:
        """Return the rows that ``mask`` would change."""
        return (
            self._matched(df, exact).where("pseudonym IS NOT NULL").select(df.columns)
        )

    def _matched(self, df: DataFrame, exact: bool) -> DataFrame:
        is_erased = self.of(F.col("user_id") if exact else F.trim("user_id")) == F.col(
            "pseudonym"
        )
        if find_pii_column(df) == "user_id":
            return df.join(self.registered(), is_erased, "left")
        fields_df = df.selectExpr(
            "line", f"explode({_LINE_FIELDS_EXPR}) AS user_id"
        ).where("trim(user_id) != ''")
        matched_lines_df = (
            fields_df.join(self.registered(), is_erased)
            .groupBy("line")
            .agg(F.min("pseudonym").alias("pseudonym"))
        )
        return df.join(matched_lines_df, "line", "left")
