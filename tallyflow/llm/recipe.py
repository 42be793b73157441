"""The standard training mix: source-to-domain mapping and target mixture weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyflow.functions.constants import look_up
from tallyflow.llm.mixing import MixtureLevel, mix_to_weights

DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10"),
}
OTHER_DOMAIN = "web"

LEVELS = (
    MixtureLevel("domain", {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}),
    MixtureLevel("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}, default=0.01),
    MixtureLevel("source"),
)
MAX_EPOCHS = 2


def build_standard_mix(
    docs: DataFrame, total_tokens: int | None = None, seed: int = 0
) -> DataFrame:
    """Add a `domain` column and sample with `mix_to_weights` by `domain`, `lang` and `source`."""
    source_to_domain = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    domain = coalesce(look_up(source_to_domain, col("source")), lit(OTHER_DOMAIN))
    return mix_to_weights(
        docs.withColumn("domain", domain), LEVELS, total_tokens, MAX_EPOCHS, seed
    )
