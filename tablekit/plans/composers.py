"""Who wrote the tracks: composer texts split into names, and names brought together into people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.catalog import checkpointed, read_table

COMPOSER_CREDITS_SQL = """
WITH parts AS (
    SELECT TrackId, Milliseconds, trim(regexp_replace(unnest(string_split_regex(Composer, '[,;/&]')), ' +', ' ', 'g')) AS name FROM tracks
), named AS (
    SELECT *, lower(name) AS key FROM parts WHERE name <> ''
), surnames AS (
    SELECT split_part(key, ' ', -1) AS surname, any_value(key) AS person
    FROM (SELECT DISTINCT key FROM named WHERE contains(key, ' ')) GROUP BY surname HAVING count(*) = 1
), credits AS (
    SELECT DISTINCT TrackId, Milliseconds, coalesce(person, key) AS person FROM named LEFT JOIN surnames ON surname = key
), together AS (
    SELECT a.person, count(DISTINCT b.person) AS partners
    FROM credits a JOIN credits b ON a.TrackId = b.TrackId AND a.person <> b.person GROUP BY a.person
), spelled AS (
    SELECT key, name FROM named GROUP BY key, name QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, name) = 1
)
SELECT name AS composer, count(*) AS tracks, count_if(writers = 1)::BIGINT AS alone, coalesce(any_value(partners), 0) AS partners,
       sum(Milliseconds)::BIGINT AS milliseconds
FROM (SELECT *, count(*) OVER (PARTITION BY TrackId) AS writers FROM credits)
LEFT JOIN together USING (person) JOIN spelled ON key = person
GROUP BY person, name
"""


def credited_names(tracks: DataFrame) -> DataFrame:
    """``TrackId, Milliseconds, name, key``: each name in a composer text, ``key`` being its lower-case form.

    Names are parted by ``,``, ``;``, ``/`` or ``&``; white space around and within them doesn't count.
    """
    parts = tracks.select("TrackId", "Milliseconds", F.explode(F.split("Composer", "[,;/&]")).alias("part"))
    return parts.select("TrackId", "Milliseconds", F.trim(F.regexp_replace("part", " +", " ")).alias("name")).where("name != ''").withColumn("key", F.lower("name"))


def people(names: DataFrame) -> DataFrame:
    """``key, person, composer`` of every name: whom it means, and how that person is mostly spelled.

    A surname alone means the only person known by it. If several people
    share it, or none has it, it stands for itself.
    """
    spelled = checkpointed(names.groupBy("key", "name").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.min_by("name", F.struct(-F.col("n"), "name")).alias("composer")))
    surname = F.element_at(F.split("key", " "), -1)
    known = spelled.where("contains(key, ' ')").groupBy(surname.alias("key")).agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("key").alias("person"), "composer")).alias("meant")).where("n = 1")
    return spelled.join(known.select("key", "meant"), "key", "left").select(
        "key", F.coalesce("meant.person", "key").alias("person"), F.coalesce("meant.composer", "composer").alias("composer"))


def credits(tracks: DataFrame) -> DataFrame:
    """Per composer: ``tracks`` written, how many of them ``alone``, different ``partners`` and total ``milliseconds``.

    The people of a track are gathered in one small array, so no composer's
    tracks ever meet in one task, however many there are.
    """
    names = checkpointed(credited_names(tracks))
    found = checkpointed(people(names))
    written = checkpointed(names.join(found.select("key", "person"), "key").groupBy("TrackId", "Milliseconds").agg(F.collect_set("person").alias("writers")))
    each = written.select("Milliseconds", "writers", F.explode("writers").alias("person"))
    partners = each.select("person", F.explode("writers").alias("other")).where("person != other").distinct().groupBy("person").agg(F.count("*").alias("partners"))
    totals = each.groupBy("person").agg(
        F.count("*").alias("tracks"), F.count_if(F.size("writers") == 1).alias("alone"), F.sum("Milliseconds").alias("milliseconds"))
    return totals.join(partners, "person", "left").join(found.where("key = person"), "person").select(
        "composer", "tracks", "alone", F.coalesce("partners", F.lit(0)).alias("partners"), "milliseconds")


def composer_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each composer wrote, alone and with others, whatever the spelling of the credits."""
    return credits(read_table(spark, base_dir, "tracks"))
