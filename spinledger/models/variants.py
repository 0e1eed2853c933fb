"""Entity resolution that links remasters, live takes, edits and spelling variants to one song.

Each title a track has had produces blocking keys scoped to its artists. Exact title matches are
linked directly. Titles one edit apart use sorted-neighbourhood matching: tracks are sorted by
duration, by audio features and by popularity, and adjacent tracks are linked if the recordings
match. This avoids all-pairs comparison within a block. Songs are the connected components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from spinledger.functions.basics import to_struct
from spinledger.functions.unicode_text import fold_text, deletion_hashes
from spinledger.operators.graphs import connected_components
from spinledger.operators.joins import skew_join
from spinledger.operators.ordered import (
    PRECEDING_ROWS,
    running_max,
    with_global_rank,
    with_running,
)
from spinledger.operators.picking import last_rows
from spinledger.plans.sound import build_feature_vectors
from spinledger.schemas import UNIT_INTERVAL_FEATURES
from spinledger.sources.scratch import checkpoint

# Keywords that identify a version suffix. "Reprise" and "Pt. 2" indicate different songs.
VERSION_WORDS = (
    "acoustic anniversary bonus cut deluxe demo edit feat featuring ft live mix mono remaster "
    "remastered remix session stereo unplugged version"
).split()

# Titles that artists reuse for different songs. These are only linked if the recordings match.
GENERIC_TITLES = ("interlude", "intro", "outro", "skit", "untitled")

# Fuzzy title matches are the same recording if their durations or audio features are this close.
DURATION_TOLERANCE_MS = 3000
MAX_SOUND_DISTANCE = 0.1

# Fallback when neither can be compared: the maximum edit distance as a fraction of title length.
MAX_RELATIVE_EDIT_DISTANCE = 0.2

_VERSION_WORD_PATTERN = rf"\b(?:{'|'.join(VERSION_WORDS)})\b"
_BRACKETED_VERSION_PATTERN = (
    rf"[(\[](?=[^()\[\]]*{_VERSION_WORD_PATTERN})[^()\[\]]*[)\]]"
)
_DASH_VERSION_PATTERN = rf"\s[-–]\s(?=[^-–]*{_VERSION_WORD_PATTERN})[^-–]*"
_QUOTED_VERSION_PATTERN = rf',\s*"{_VERSION_WORD_PATTERN}"'
_VERSION_NOTE_PATTERN = (
    f"{_BRACKETED_VERSION_PATTERN}|{_DASH_VERSION_PATTERN}|{_QUOTED_VERSION_PATTERN}"
)
_ARTIST_SEPARATOR_PATTERN = r"[,;] | (?:&|and|with|x|/|feat\.?|ft\.?|featuring) "


def _strip_non_alphanumeric(text: Column) -> Column:
    """Keep only letters and digits, or return the trimmed text if it has none (e.g. "!!!")."""
    stripped = regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", "")
    return when(stripped != "", stripped).otherwise(trim(text))


def _sound_distance(a: str, b: str) -> Column:
    return sqrt(
        sum((col(a)[i] - col(b)[i]) ** 2 for i in range(len(UNIT_INTERVAL_FEATURES)))
    )


def match_variants(
    history: DataFrame, track_features: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Map each played track to a song, identified by the ID and title of its most played track.

    ``listings`` adds tracks that have not been played yet, along with their audio features.
    ``relation`` describes how the track's title matches the song's: ``lead``, ``same_title``,
    ``version`` or ``respelled``. ``sound_distance`` is the distance between their feature vectors.
    """
    track_cols = ["track_id", "track_name", "artists", "duration_ms"]
    records = history.select(*track_cols, lit(1).alias("plays"))
    if listings is not None:
        records = records.union(listings.select(*track_cols, lit(0)))
        # Listings have no lookup timestamp, so any fetched features take precedence.
        track_features = track_features.unionByName(listings, allowMissingColumns=True)
    titles = checkpoint(_normalize_titles(records))
    features = build_feature_vectors(track_features)
    vectors = checkpoint(
        features.select("track_id", array(*UNIT_INTERVAL_FEATURES).alias("sound"))
    )
    songs = connected_components(
        _build_variant_edges(titles, vectors)
    ).withColumnRenamed("node", "track_id")
    primary_titles = last_rows(
        titles,
        ["track_id"],
        ["plays", "track_name", "artists"],
        F.sum("plays").alias("total"),
    )
    tracks = checkpoint(
        primary_titles.join(songs, "track_id", "left")
        .join(vectors, "track_id", "left")
        .withColumn("component", coalesce("component", "track_id"))
    )
    track_struct = struct("track_id", "track_name", "title", "core", "sound")
    canonical_tracks = tracks.groupBy("component").agg(
        min_by(track_struct, struct(-col("total"), "track_id")).alias("lead"),
        count("*").alias("song_tracks"),
        F.sum("total").alias("song_plays"),
    )
    relation = (
        when(col("track_id") == col("lead.track_id"), "lead")
        .when(col("title") == col("lead.title"), "same_title")
        .when(col("core") == col("lead.core"), "version")
        .otherwise("respelled")
    )
    return skew_join(tracks, canonical_tracks, ["component"]).select(
        "track_id",
        "track_name",
        "artists",
        col("total").alias("times_played"),
        col("lead.track_id").alias("song_id"),
        col("lead.track_name").alias("song_name"),
        relation.alias("relation"),
        _sound_distance("sound", "lead.sound").alias("sound_distance"),
        "song_tracks",
        "song_plays",
    )


def _normalize_titles(records: DataFrame) -> DataFrame:
    """Normalize each distinct title and artist credit of a track for matching."""
    title = col("title")
    return (
        records.groupBy("track_id", "track_name", "artists")
        .agg(
            F.sum("plays").alias("plays"),
            F.max("duration_ms").cast("double").alias("length"),
        )
        .withColumns({"title": fold_text("track_name"), "credit": fold_text("artists")})
        .withColumns(
            {
                "title": _strip_non_alphanumeric(title),
                "core": _strip_non_alphanumeric(
                    regexp_replace(title, rf"(?!\A)(?:{_VERSION_NOTE_PATTERN})", "")
                ),
                "credit": transform(
                    split("credit", _ARTIST_SEPARATOR_PATTERN), _strip_non_alphanumeric
                ),
            }
        )
    )


def _build_variant_edges(titles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) between tracks of one song, skipping blank titles and credits."""
    core, credit = col("core"), col("credit")
    # Key on the lead artist and on the sorted credits, as featured artists and credit order vary.
    artist_keys = array_distinct(array(credit[0], array_join(sort_array(credit), ",")))
    # Titles with different numbers are different songs, however similar the rest of the text is.
    scope = xxhash64("by_whom", regexp_replace(core, r"\P{N}+", ""))
    valid_titles = titles.filter((core != "") & (credit[0] != "")).join(
        vectors, "track_id", "left"
    )
    scoped = valid_titles.withColumn("by_whom", explode(artist_keys)).withColumn(
        "scope", scope
    )

    popularity = when(isnotnull("sound"), struct("plays", "track_id"))
    by_title = scoped.groupBy("scope", "core").agg(
        F.min("track_id").alias("b"), max_by("sound", popularity).alias("usual_sound")
    )
    scoped = checkpoint(skew_join(scoped, by_title, ["scope", "core"]))
    exact_matches = scoped.filter(~core.isin(*GENERIC_TITLES)).select(
        col("track_id").alias("a"), "b"
    )
    return exact_matches.union(_find_fuzzy_matches(scoped))


def _find_fuzzy_matches(scoped: DataFrame) -> DataFrame:
    """Sort each block of similar titles and return adjacent pairs that are the same recording."""
    is_distinctive = ~col("core").isin(*GENERIC_TITLES) & (
        length("core") * MAX_RELATIVE_EDIT_DISTANCE >= 1
    )
    is_version = col("title") != col("core")
    flags = {"is_telling": is_distinctive, "is_version": is_version}
    match_cols = ["track_id", "length", "sound", "usual_sound", *flags]
    spellings = scoped.withColumns({"spelling": xxhash64("scope", "core"), **flags})
    keys = checkpoint(_build_blocking_keys(spellings))
    candidates = skew_join(
        spellings.select("spelling", "plays", *match_cols), keys, ["spelling"], "inner"
    )
    # A track appears in many blocks, so use its rank as a compact surrogate key. The recording
    # attributes are joined back only once per distinct pair.
    tracks = with_global_rank(candidates, match_cols)

    feature_sum = sum(col("sound")[i] for i in range(len(UNIT_INTERVAL_FEATURES)))
    sort_keys = posexplode(array("length", feature_sum, "plays")).alias("line", "place")
    # When several titles of a track tie, the last-ranked one is paired with both neighbours.
    tiebreakers = {
        "track": F.min("rank").over(Window.partitionBy("track_id")),
        "turn": -col("rank"),
    }
    blocks = (
        tracks.withColumns(tiebreakers)
        .withColumn("key", explode("keys"))
        .select("key", "rank", *tiebreakers, sort_keys)
    )
    previous = running_max(struct("place", "rank"), PRECEDING_ROWS)
    neighbours = with_running(
        blocks, ["key", "line"], ["place", *tiebreakers], previous=previous
    )
    pairs = (
        neighbours.select("rank", "previous.rank").toDF("a", "b").dropna().distinct()
    )
    for side in "ab":
        attrs = tracks.select(
            col("rank").alias(side), to_struct(match_cols).alias(f"track_{side}")
        )
        pairs = pairs.join(attrs, side)
    return pairs.filter(_is_same_recording("track_a", "track_b")).select(
        "track_a.track_id", "track_b.track_id"
    )


def _build_blocking_keys(spellings: DataFrame) -> DataFrame:
    """Return the blocking ``keys`` that can produce new matches for each ``spelling``.

    A key unique to one spelling only groups identical titles. These are already linked by exact
    match unless they are generic, in which case a single such key is enough.
    """
    keys = (
        spellings.select("spelling", "scope", "core")
        .distinct()
        .withColumn("key", explode(deletion_hashes("core")))
        .select(
            "spelling",
            xxhash64("scope", "key").alias("key"),
            col("core").isin(*GENERIC_TITLES).alias("is_generic"),
        )
    )
    # Each window partition holds only spellings one edit apart, regardless of their track counts.
    is_shared = count("*").over(Window.partitionBy("key")) > 1
    blocking_key = when(is_shared, col("key")).when(col("is_generic"), col("spelling"))
    pruned_keys = keys.select("spelling", blocking_key.alias("key")).dropna()
    return pruned_keys.groupBy("spelling").agg(collect_set("key").alias("keys"))


def _is_same_recording(a: str, b: str) -> Column:
    """Compare two tracks on the strongest signal both have, falling back to title similarity.

    ``usual_sound`` is the feature vector of the most played track with the same core title.
    """
    left, right = col(a), col(b)
    durations_match = F.abs(left["length"] - right["length"]) <= DURATION_TOLERANCE_MS
    # Live takes and edits vary in duration, so a mismatch does not rule out a link.
    either_is_version = left["is_version"] | right["is_version"]
    return coalesce(
        _sound_distance(f"{a}.sound", f"{b}.sound") <= MAX_SOUND_DISTANCE,
        when(durations_match | ~either_is_version, durations_match),
        _sound_distance(f"{a}.usual_sound", f"{b}.usual_sound") <= MAX_SOUND_DISTANCE,
        left["is_telling"] & right["is_telling"],
    )
