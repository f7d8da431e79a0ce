"""Jobs whose inputs are plain text files instead of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrec.operators import cleaning, listening
from playrec.plans import inputs
from playrec.session import configure
from playrec.sources.tables import read_text_lines


def load_listening_files(spark: SparkSession, plays: str, artists: str, aliases: str) -> DataFrame:
    """Named, typed plays from three text files or folders of them: the log, the catalogue and the alias list.

    One row per well-formed log line: ``user_id, item_id, raw_item_id, rating, name``. ``item_id`` is the canonical artist, ``name`` its
    current name (null if it has none). The last line of an alias or catalogue id counts. Malformed log and alias lines
    are kept with their reason in the work folder.
    """
    configure(spark)
    good, _ = inputs.quarantine_plays(spark, read_text_lines(spark, plays, with_line_order=False))
    mapping = cleaning.alias_map(inputs.quarantine_aliases(spark, read_text_lines(spark, aliases)))
    names = listening.latest_names(cleaning.clean_catalog(read_text_lines(spark, artists))).select("item_id", "name")
    canon = cleaning.canonicalize(good, mapping)
    return canon.join(names, "item_id", "left").select("user_id", "item_id", "raw_item_id", "rating", F.col("name"))
