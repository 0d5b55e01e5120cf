"""Per-file license detection using only built-in DataFrame functions.

Headers and license files are matched against license templates by the cosine similarity of their
sparse TF-IDF vectors, computed with a join on terms. A file that declares no license inherits it
from the license file in its nearest ancestor directory, resolved with a join on path prefixes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.license_templates import build_license_templates
from tallyloom.sources.scratch import materialize

# Upper bound on the total number of template terms, since they are all broadcast.
MAX_TEMPLATE_TERMS = 1_000_000

# This notice often precedes a license grant in the same header, so any other match takes priority.
_ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A license header must contain at least one of these keywords.
_LEGAL_KEYWORDS_PATTERN = (
    "licen[sc]|copyright|rights reserved|permission|redistribut|public domain|warrant"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser|lib))?$"
)
_BLANK_LINE_PATTERN = r"\n[\s#*/;%-]*\n"
_TERM_PATTERN = r"\d+(?:\.\d+)?|\p{L}[\p{L}\d]*"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, *, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the license of each file from its `path` and `text`.

    Drops `text` and adds `license`, its cosine `similarity`, `origin` (`license_file`, `header`,
    `inherited` or `none`) and `license_path`, the file that declares the license. Templates are
    (`license`, `text`) rows. Any line or paragraph with a legal keyword counts as a header,
    wherever it appears. License files are also matched on their full text; one with no match gets
    `NOASSERTION`, which is inherited like any other license.

    Ties are broken alphabetically by license. Null or empty text declares no license, a null path
    inherits none, and duplicate rows are preserved. Other columns are passed through.
    """
    output_cols = ("license", "similarity", "origin", "license_path")
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    passthrough_cols = files.drop("text", *output_cols).columns
    # Most files have no legal passages; give each a unique join key to avoid skew.
    join_key = F.when(F.size("passages") > 0, F.xxhash64("passages"))
    join_key = join_key.otherwise(F.monotonically_increasing_id())
    scanned = materialize(
        files.select(
            F.struct(
                *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_cols)
            ).alias("row"),
            F.regexp_replace(F.concat(F.lit("/"), "path"), "/+", "/").alias("place"),
            is_license_file.alias("is_license_file"),
            _extract_legal_passages(F.col("text"), is_license_file).alias("passages"),
        ).withColumn("wording", join_key)
    )
    templates = (
        build_license_templates(files.sparkSession) if templates is None else templates
    )
    declared_licenses = _match_declared_licenses(scanned, templates, min_similarity)
    file_matches = scanned.drop("passages").join(declared_licenses, "wording", "left")
    file_matches = file_matches.withColumn(
        "directory", F.regexp_replace("place", "/[^/]*$", "")
    )

    no_assertion = F.struct(
        F.lit("NOASSERTION").alias("license"), F.lit(0.0).alias("similarity")
    )
    match = F.coalesce("match", F.when(F.col("is_license_file"), no_assertion))
    file_matches = file_matches.withColumn(
        "match", match.withField("license_path", F.col("row.path"))
    )
    resolved = F.coalesce("match", "inherited")
    return file_matches.join(
        _resolve_inherited_licenses(file_matches), "directory", "left"
    ).select(
        "row.*",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("match").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        resolved["license_path"].alias("license_path"),
    )


def compute_template_similarities(
    passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compute the cosine similarity of each (`passage`, `text`) row to templates sharing a term.

    Terms are unigrams and bigrams, weighted by 1 + ln(count) times their smoothed IDF across
    licenses. Out-of-vocabulary terms, such as author names, get the minimum IDF of 1.
    """
    postings = F.broadcast(_build_inverted_index(templates))
    terms = _count_terms(passages, "passage").join(postings, "term", "left")
    weight = (1 + F.log("count")) * F.coalesce("rarity", F.lit(1.0))
    shared_term = F.when(
        F.isnotnull("rarity"), F.struct(weight.alias("weight"), "templates")
    )
    # The collected list is bounded by the size of the template vocabulary.
    vectors = terms.groupBy("passage").agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"),
        F.collect_list(shared_term).alias("shared"),
    )
    cosine = F.sum(F.col("weight") / F.col("norm") * F.col("unit_weight"))
    return (
        vectors.select("passage", "norm", F.inline("shared"))
        .select("passage", "norm", "weight", F.inline("templates"))
        .groupBy("passage", "license", "template")
        .agg(F.round(cosine, 9).alias("similarity"))
        .drop("template")
    )


def _extract_legal_passages(text: Column, is_license_file: Column) -> Column:
    def has_legal_keyword(passage: Column) -> Column:
        return passage.rlike(f"(?i){_LEGAL_KEYWORDS_PATTERN}")

    passages = F.concat(F.split(text, "\n"), F.split(text, _BLANK_LINE_PATTERN))
    full_text = F.when(is_license_file, F.array(text)).otherwise(F.array())
    return F.when(
        has_legal_keyword(text),
        F.array_union(F.filter(passages, has_legal_keyword), full_text),
    )


def _match_declared_licenses(
    scanned: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best license match per `wording` key, scoring each distinct passage once."""
    passages = scanned.select("wording", F.explode("passages").alias("text"))
    passages = passages.withColumn("passage", F.xxhash64("text"))
    # Deduplication partitions the rows by passage, so counting terms needs no further shuffle.
    similarities = compute_template_similarities(
        passages.dropDuplicates(["passage"]), templates
    )
    sort_key = F.struct(
        F.col("license") == _ALL_RIGHTS_RESERVED, -F.col("similarity"), "license"
    )
    best_match = F.min_by(F.struct("license", "similarity"), sort_key).alias("match")
    matches = (
        similarities.filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(best_match)
    )
    candidates = (
        passages.select("wording", "passage")
        .distinct()
        .join(materialize(matches), "passage")
    )
    return materialize(
        candidates.select("wording", "match.*").groupBy("wording").agg(best_match)
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Map each directory to the nearest license file, in the directory itself or an ancestor."""
    sort_key = F.struct(-F.col("match.similarity"), "match")
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min_by("match", sort_key).alias("match"))
    )
    segments = F.split("directory", "/")
    prefixes = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    directories = files.select("directory").distinct()
    ancestors = directories.select(
        "directory", F.posexplode(prefixes).alias("depth", "ancestor")
    )
    candidates = ancestors.join(materialize(directory_licenses), "ancestor")
    nearest_match = F.max_by("match", "depth").alias("inherited")
    return materialize(candidates.groupBy("directory").agg(nearest_match))


def _build_inverted_index(templates: DataFrame) -> DataFrame:
    """Map each term to its IDF and its L2-normalized TF-IDF weight in each template."""
    unique_templates = templates.select("license", "text").dropna().distinct()
    counts = _count_terms(
        unique_templates.withColumn("template", F.xxhash64("text")),
        "license",
        "template",
    )
    counts = materialize(counts)
    num_terms, num_licenses = counts.agg(
        F.count("*"), F.count_distinct("license")
    ).first()
    if num_terms > MAX_TEMPLATE_TERMS:
        raise ValueError(
            f"the templates have {num_terms} terms; at most {MAX_TEMPLATE_TERMS} fit"
        )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = (1 + F.log("count")) * F.col("rarity")
    norm = F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("license", "template"))
    )
    return (
        counts.withColumn("rarity", 1 + F.log((1 + num_licenses) / (1 + doc_freq)))
        .withColumn("unit_weight", weight / norm)
        .groupBy("term", "rarity")
        .agg(
            F.collect_list(F.struct("license", "template", "unit_weight")).alias(
                "templates"
            )
        )
    )


def _count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    words = F.col("words")
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda first, second: F.concat(first, F.lit(" "), second)
    )
    terms = texts.select(*keys, tokens.alias("words")).select(
        *keys, F.explode(F.concat(words, F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").count()
