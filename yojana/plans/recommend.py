"""Profile-to-scheme recommendation: retrieval, the relevance gate, contexts and prompts.

Plan shape. Each distinct search text is encoded and searched once (top 15 serves both presets: the
direct preset's top 8 is its prefix). The per-text hit arrays, with each scheme's display text,
lower-cased match text and yearly amount attached, are joined to the people by text; that join
broadcasts the hit arrays when their measured size allows, so profiles are not shuffled at all.
Everything per person (gate, cap, renumbering, counts, context, prompt) is then an array
expression on that person's row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yojana.functions.amounts import annual_amount
from yojana.functions.encoders import HashingEncoder
from yojana.functions.text import blank_if_null, first_line, income_text, is_blank, normalize_token, truncate
from yojana.operators.joins import join_small
from yojana.operators.profiles import dedupe_requests, profile_queries, validate_profiles, with_queries
from yojana.plans.generation import TemplateGenerator, generate, generate_once
from yojana.plans.catalog import EXTRACT_BENEFIT_AMOUNTS_SQL
from yojana.plans.index import HASHED_INDEX_CTES, build_vector_index, hashed_top_k_sql, index_payload
from yojana.plans.requests import FORM_ERRORS_SQL
from yojana.plans.search import search_texts
from yojana.session import scratch_path
from yojana.sources.tables import materialize, read_table, save_table, spread

SCORE_THRESHOLD = 0.4   # a hit passes on similarity when its score is strictly above this
FILTERED_K = 15         # hits retrieved per person by the filtered preset
DIRECT_K = 8            # hits retrieved per person by the direct preset
MAX_SCHEMES = 8         # passing hits kept per person by the filtered preset

# Lengths (in code points) of the fields quoted in the detailed and compact contexts.
DETAILED_LIMITS = {"eligibility": 300, "benefits": 300, "application": 200}
COMPACT_LIMITS = {"eligibility": 200, "benefits": 200}
APPLY_STEP_LIMIT = 200

PAYLOAD_TEXT = ["scheme_name", "category", "level", "eligibility", "benefits", "application"]


def hit_payload(index: DataFrame) -> DataFrame:
    """Per scheme: the text shown in contexts (cut to the longest length any context quotes), the
    whole lower-cased eligibility and category the keyword test reads, and the yearly amount.

    Cutting display text here keeps the per-text hit arrays, which are broadcast, small.
    """
    base = index_payload(index, PAYLOAD_TEXT)
    return base.select(
        "scheme_id", "scheme_name", "category", "level",
        truncate("eligibility", DETAILED_LIMITS["eligibility"]).alias("eligibility"),
        truncate("benefits", DETAILED_LIMITS["benefits"]).alias("benefits"),
        truncate("application", DETAILED_LIMITS["application"]).alias("application"),
        F.lower(blank_if_null("eligibility")).alias("elig_lc"),
        F.lower(blank_if_null("category")).alias("cat_lc"),
        annual_amount("benefits").alias("annual_amount"),
    )


def attach_hits(people: DataFrame, index: DataFrame, encoder, presets: dict[str, tuple[str, int]],
                payload: DataFrame | None = None, finish: dict[str, Callable[[Column], Column]] | None = None,
                **knn_options) -> DataFrame:
    """Add one hit array per preset. ``presets`` maps an output column to (text column, k).

    ``finish`` may map such a column to a function of its hits. What it returns takes the hits' place and is
    computed once per search text, not once per person.
    ``payload`` may pass the stored result of ``hit_payload``, for callers that search one index many times.
    """
    text_cols = sorted({t for t, _ in presets.values()})
    texts = None
    for t in text_cols:
        part = people.select(F.col(t).alias("query_text"))
        texts = part if texts is None else texts.unionByName(part)
    k = max(kk for _, kk in presets.values())
    hits, n_texts = search_texts(texts, index, encoder, k, hit_payload(index) if payload is None else payload, **knn_options)
    hit_type = hits.schema["hits"].dataType
    out = spread(people)
    for out_col, (t, kk) in presets.items():
        finished = (finish or {}).get(out_col, lambda found: found)
        per_text = hits.select(F.col("query_text").alias(t), finished(F.slice("hits", 1, kk)).alias(out_col))
        out = join_small(out, per_text, t, "left", small_rows=n_texts)
        out = out.withColumn(out_col, F.coalesce(F.col(out_col), finished(F.array().cast(hit_type))))
    return out


# Form fields that decide a person's hits, the most telling first.
ALIKE_FIELDS = ["occupation", "state", "category", "gender", "income"]


def store_alike(people: DataFrame, name: str) -> DataFrame:
    """Write ``people`` once, with equal form fields next to each other within each task.

    The contexts and prompts made from them then recur from row to row, so that tables of these long texts compress well.
    """
    return materialize(people.sortWithinPartitions(*ALIKE_FIELDS), name)


def keyword_match(h: Column, keywords: Column) -> Column:
    """Some keyword is a substring of the hit's lower-cased eligibility or category."""
    return F.exists(keywords, lambda w: F.contains(h["elig_lc"], w) | F.contains(h["cat_lc"], w))


HIT_FIELDS = ["scheme_id", "score", "scheme_name", "category", "level", "eligibility", "benefits", "application",
              "elig_lc", "cat_lc", "annual_amount"]


def annotate_hits(hits: Column, keywords: Column, threshold: float = SCORE_THRESHOLD) -> Column:
    """Each hit with ``pass_score`` and ``pass_keyword`` (one struct built per hit)."""
    return F.transform(hits, lambda h: F.struct(
        h["rank"].alias("rank"), *[h[f].alias(f) for f in HIT_FIELDS],
        (h["score"] > F.lit(threshold)).alias("pass_score"),
        keyword_match(h, keywords).alias("pass_keyword")))


def gate_hits(hits: Column, limit: int = MAX_SCHEMES, keywords: Column | None = None) -> Column:
    """Hits passing on score or keyword, in retrieval order, the first ``limit`` of them, renumbered.

    Each kept hit gets ``orig_rank`` (its retrieval position), ``rank`` (1..n) and ``passed_on``.
    The hits are annotated, or plain with the person's ``keywords`` beside them. Plain hits cost less: keywords
    are looked for only where the score is not enough, and only kept hits are copied.
    """
    def on_score(h):
        return h["pass_score"] if keywords is None else h["score"] > F.lit(SCORE_THRESHOLD)

    def on_keyword(h):
        return h["pass_keyword"] if keywords is None else keyword_match(h, keywords)

    passing = F.filter(hits, lambda h: on_score(h) | on_keyword(h))
    return F.transform(F.slice(passing, 1, limit), lambda h, i: F.struct(
        (i + 1).cast("int").alias("rank"), h["rank"].alias("orig_rank"), *[h[f].alias(f) for f in HIT_FIELDS],
        F.when(on_score(h), F.lit("score")).otherwise(F.lit("keyword")).alias("passed_on")))


def judge_hits(people: DataFrame, judged: Column | None = None) -> DataFrame:
    """Annotate the hits in ``retrieved`` and add ``final``, the gated ones; both null where ``judged`` is false.

    Each is computed from the plain hits, so that Spark leaves out the one that a query does not read.
    """
    hits, keywords = F.col("retrieved"), F.col("keywords")
    columns = {"retrieved": annotate_hits(hits, keywords), "final": gate_hits(hits, keywords=keywords)}
    return people.withColumns(columns if judged is None else {name: F.when(judged, c) for name, c in columns.items()})


def detailed_context(hits: Column) -> Column:
    """Numbered blocks with name, topic, level, eligibility, benefits and how to apply; '' if none.

    The texts are quoted as they stand in the hits, where ``hit_payload`` has cut them once per scheme.
    """
    def block(h):
        return F.concat(
            F.lit("\nScheme "), h["rank"].cast("string"), F.lit(": "), h["scheme_name"],
            F.lit("\nCategory: "), h["category"], F.lit(" | Level: "), h["level"],
            F.lit("\nEligibility: "), h["eligibility"],
            F.lit("\nBenefits: "), h["benefits"],
            F.lit("\nHow to Apply: "), h["application"],
            F.lit("\n---"))
    return F.array_join(F.transform(hits, block), "")


def compact_context(hits: Column) -> Column:
    """One bullet per hit with name, eligibility and benefits; '' if none."""
    def block(h):
        return F.concat(
            F.lit("\n- "), h["scheme_name"],
            F.lit(": Eligibility: "), truncate(h["eligibility"], COMPACT_LIMITS["eligibility"]),
            F.lit(" | Benefits: "), truncate(h["benefits"], COMPACT_LIMITS["benefits"]))
    return F.array_join(F.transform(hits, block), "")


def scheme_ids(hits: Column) -> Column:
    return F.transform(hits, lambda h: h["scheme_id"])


def _shown(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("not given"))


def _income_shown() -> Column:
    """Whole rupees as plain digits with '.0' (80000.0, 15000000.0), other amounts in their
    shortest decimal form; 'not given' when missing."""
    inc = F.col("income")
    return (F.when(inc.isNull(), F.lit("not given"))
             .when(inc == F.floor(inc), F.concat(income_text(inc), F.lit(".0")))
             .otherwise(inc.cast("string")))


def display_name() -> Column:
    """The person's name, or 'User' when it is missing or blank."""
    return F.when(F.col("name").isNull() | is_blank("name"), F.lit("User")).otherwise(F.col("name"))


# Prompt templates. Each is a list of literal strings and field names, concatenated in order.
_REPLY_FORMAT = (
    "\n\nReply in plain words. Leave out schemes whose conditions the person does not meet. Every scheme you keep "
    "gets one paragraph: its name, the condition that the person fulfils, what it pays or provides, and how and "
    "where to apply. Close with one figure: what all kept schemes together are worth in a year."
)
FILTERED_TEMPLATE = [
    "SCHEMES ON FILE", "context", "\n\nWHO IS ASKING\n", "name", ", aged ", "age", " (gender: ", "gender", "), works as: ",
    "occupation", ". Lives in: ", "state", ". Community: ", "category", ". Earns per year, in rupees: ", "income", ".",
    _REPLY_FORMAT,
]
DIRECT_TEMPLATE = [
    "SCHEMES ON FILE", "context", "\n\nWHO IS ASKING\n", "name", ", aged ", "age", ", works as: ", "occupation",
    ". Lives in: ", "state", ". Community: ", "category", ". Earns per year, in rupees: ", "income", ".", _REPLY_FORMAT,
]
SHORT_TEMPLATE = [
    "name", " | ", "age", " | ", "occupation", " | ", "state", " | ", "category", " | Rs ", "income", "\n", "context",
    "\n\nWhich of these fit? Per scheme, in one line: name, reason, benefit, way to apply. Then the yearly sum.",
]
TEMPLATES = {"filtered": FILTERED_TEMPLATE, "direct": DIRECT_TEMPLATE, "short": SHORT_TEMPLATE}
_FIELDS = {"name", "occupation", "state", "income", "category", "gender", "age", "context"}


def render_prompt(template: list[str] | str = "filtered", context: str | Column = "context") -> Column:
    """One prompt per row from the person's fields and ``context``, in the given template."""
    parts = TEMPLATES[template] if isinstance(template, str) else template
    values = {"name": display_name(), "income": _income_shown(),
              "context": F.coalesce(F.col(context) if isinstance(context, str) else context, F.lit(""))}
    cols = []
    for p in parts:
        if p in _FIELDS:
            cols.append(values.get(p, _shown(p)))
        else:
            cols.append(F.lit(p))
    return F.concat(*cols)


def prompt_hash(prompt: str | Column = "prompt") -> Column:
    return F.sha2(F.col(prompt) if isinstance(prompt, str) else prompt, 256)


# --- the filtered preset over profiles -----------------------------------------------------------

def filtered_profiles(profiles: DataFrame, index: DataFrame, encoder, **knn_options) -> DataFrame:
    """Every profile with ``retrieved`` (15 annotated hits) and ``final`` (gated, capped hits)."""
    people = with_queries(profiles)
    return judge_hits(attach_hits(people, index, encoder, {"retrieved": ("query_filtered", FILTERED_K)}, **knn_options))


def _final_rows(df: DataFrame, key: str, carry: tuple[str, ...] = ()) -> DataFrame:
    # explode_outer plus a null filter: a plain explode makes the optimizer add a size() filter
    # that evaluates the whole gate expression a second time.
    rows = (df.select(key, *carry, "keywords", F.explode_outer("final").alias("h"))
            .where(F.col("h").isNotNull()))
    return rows.select(key, *carry, "keywords", "h.*")


def profile_filter_hits(filtered: DataFrame, key: str = "profile_id") -> DataFrame:
    """One row per kept hit: ``key, rank, orig_rank, scheme_id, scheme_name, score, passed_on``."""
    return _final_rows(filtered, key).select(
        key, "rank", F.col("orig_rank").cast("int").alias("orig_rank"), "scheme_id", "scheme_name", "score", "passed_on")


def filter_outcome_counts(filtered: DataFrame, key: str = "profile_id") -> DataFrame:
    """Per person: hits retrieved, passing on score, on keyword only, dropped, and kept."""
    r = F.col("retrieved")
    n_score = F.size(F.filter(r, lambda h: h["pass_score"]))
    n_kw = F.size(F.filter(r, lambda h: ~h["pass_score"] & h["pass_keyword"]))
    return filtered.select(
        key,
        F.size(r).cast("int").alias("n_retrieved"),
        n_score.cast("int").alias("n_pass_score"),
        n_kw.cast("int").alias("n_pass_keyword_only"),
        (F.size(r) - n_score - n_kw).cast("int").alias("n_dropped"),
        F.size("final").cast("int").alias("n_final"),
    )


def explain_matches(filtered: DataFrame, key: str = "profile_id") -> DataFrame:
    """Per kept hit: the keywords that matched it, the reason it passed, and a one-line apply step."""
    rows = _final_rows(filtered, key)
    matched = F.filter(F.array_distinct("keywords"),
                       lambda w: (F.instr(F.col("elig_lc"), w) > 0) | (F.instr(F.col("cat_lc"), w) > 0))
    return rows.select(
        key, "rank", "scheme_id",
        matched.alias("matched_keywords"),
        F.when(F.col("score") > F.lit(SCORE_THRESHOLD), F.lit("similarity")).otherwise(F.lit("keyword")).alias("reason"),
        F.coalesce(truncate(first_line("application"), APPLY_STEP_LIMIT), F.lit("")).alias("apply_step"),
    )


def recommend_filtered(filtered: DataFrame, key: str = "profile_id", template: str = "filtered") -> DataFrame:
    """Per person: kept schemes, their detailed context and the prompt for a text generator."""
    ctx = filtered.withColumn("context", detailed_context(F.col("final")))
    return ctx.select(
        key,
        F.size("final").cast("int").alias("n_schemes"),
        scheme_ids(F.col("final")).alias("scheme_ids"),
        "context",
        render_prompt(template).alias("prompt"),
    )


def benefit_total(filtered: DataFrame, key: str = "profile_id") -> DataFrame:
    """Rough yearly rupee total over each person's kept schemes (0 when none is priced)."""
    f = F.col("final")
    priced = F.filter(f, lambda h: h["annual_amount"].isNotNull())
    total = F.aggregate(priced, F.lit(0).cast("decimal(38,2)"), lambda acc, h: acc + h["annual_amount"])
    return filtered.select(
        key,
        F.size(f).cast("int").alias("n_schemes"),
        F.size(priced).cast("int").alias("n_priced"),
        total.cast("decimal(18,2)").alias("total_annual"),
    )


def scheme_reach(filtered: DataFrame, key: str = "profile_id") -> DataFrame:
    """Per scheme ever kept: distinct people reached, hit rows, best rank and hits passing on score."""
    rows = profile_filter_hits(filtered, key)
    return rows.groupBy("scheme_id").agg(
        F.count_distinct(key).alias("n_profiles"),
        F.count(F.lit(1)).alias("n_hits"),
        F.min("rank").cast("int").alias("best_rank"),
        F.count_if(F.col("passed_on") == "score").alias("n_on_score"),
    )


def scheme_reach_by_state(filtered: DataFrame, key: str = "profile_id") -> DataFrame:
    """``scheme_reach`` split by the person's state as stored (null kept as its own group).

    A popular scheme in a populous state is a hot group; the distinct count runs as two grouped
    aggregates (by state, scheme and person, then by state and scheme), both combining map-side.
    """
    rows = _final_rows(filtered, key, carry=("state",))
    return rows.groupBy("state", "scheme_id").agg(
        F.count_distinct(key).alias("n_profiles"),
        F.count(F.lit(1)).alias("n_hits"),
        F.min("rank").cast("int").alias("best_rank"),
        F.count_if(F.col("passed_on") == "score").alias("n_on_score"),
    )


# --- requests: the direct preset and mixed batches -----------------------------------------------

def answerable_requests(requests: DataFrame, modes=("filtered", "direct")) -> DataFrame:
    """One row per request_id whose normalised mode is in ``modes``, with ``mode`` normalised."""
    cols = ["mode", "name", "occupation", "state", "income", "category", "gender", "age"]
    # Filter before de-duplicating (copies share their mode), so other modes are never shuffled.
    rows = (requests.select("request_id", *cols)
            .withColumn("mode", normalize_token("mode"))
            .where(F.col("mode").isin(list(modes))))
    return dedupe_requests(rows, cols).drop("n_copies")


def answer_requests(requests: DataFrame, index: DataFrame, encoder, modes=("filtered", "direct"),
                    staged: bool = True, **knn_options) -> DataFrame:
    """Answer each request with the preset it asks for, from its own form fields.

    A filtered request gets the gated top 15 (at most 8) and the detailed context; a direct request
    the top 8 unfiltered and the compact context. Returns ``request_id, mode, n_schemes,
    scheme_ids, context, prompt`` plus the form fields. With ``staged`` the de-duplicated requests
    are written once, so the request table is scanned and shuffled once.
    """
    reqs = answerable_requests(requests, modes)
    if staged:
        reqs = store_alike(reqs, "answerable-requests")
    people = with_queries(reqs)
    presets = {}
    if "filtered" in modes:
        presets["retrieved"] = ("query_filtered", FILTERED_K)
    if "direct" in modes:
        presets["direct"] = ("query_direct", DIRECT_K)
    # Everyone with the same text gets the same direct answer.
    people = attach_hits(people, index, encoder, presets, finish={"direct": lambda hits: F.struct(
        scheme_ids(hits).alias("scheme_ids"), compact_context(hits).alias("context"))}, **knn_options)
    if "filtered" in modes:
        # Only filtered requests are gated; direct requests skip the keyword scan entirely.
        people = judge_hits(people, F.col("mode") == "filtered")
    ids = context = prompt = None
    for mode in modes:
        this = F.col("mode") == mode
        if mode == "direct":
            m_ids, m_ctx = F.col("direct")["scheme_ids"], F.col("direct")["context"]
        else:
            m_ids, m_ctx = scheme_ids(F.col("final")), detailed_context(F.col("final"))
        m_prompt = render_prompt(mode, m_ctx)
        ids = F.when(this, m_ids) if ids is None else ids.when(this, m_ids)
        context = F.when(this, m_ctx) if context is None else context.when(this, m_ctx)
        prompt = F.when(this, m_prompt) if prompt is None else prompt.when(this, m_prompt)
    out = people.withColumn("scheme_ids", ids).withColumn("context", context).withColumn("prompt", prompt)
    return out.select(
        "request_id", "mode", F.size("scheme_ids").cast("int").alias("n_schemes"), "scheme_ids", "context",
        "prompt", "name", "occupation", "state", "income", "category", "gender", "age")


def recommend_direct(requests: DataFrame, index: DataFrame, encoder, **knn_options) -> DataFrame:
    """Direct-mode requests: top 8 unfiltered schemes, compact context and prompt; ``error`` null."""
    answers = answer_requests(requests, index, encoder, modes=("direct",), **knn_options)
    return answers.select("request_id", "scheme_ids", "context", "prompt",
                          F.lit(None).cast("string").alias("error"))



# --- jobs ----------------------------------------------------------------------------------------

def _index(spark: SparkSession, data_dir: str):
    encoder = HashingEncoder(64)
    return build_vector_index(read_table(spark, data_dir, "schemes"), encoder), encoder


def filtered_profiles_job(spark: SparkSession, data_dir: str, **knn_options) -> DataFrame:
    index, encoder = _index(spark, data_dir)
    return filtered_profiles(read_table(spark, data_dir, "profiles"), index, encoder, **knn_options)


def profile_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_queries(read_table(spark, data_dir, "profiles"))


def validate_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_profiles(read_table(spark, data_dir, "profiles"))


def profile_filter_hits_job(spark: SparkSession, data_dir: str, **knn_options) -> DataFrame:
    return profile_filter_hits(filtered_profiles_job(spark, data_dir, **knn_options))


def filter_outcome_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_outcome_counts(filtered_profiles_job(spark, data_dir))


def explain_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_matches(filtered_profiles_job(spark, data_dir))


def benefit_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return benefit_total(filtered_profiles_job(spark, data_dir))


def scheme_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheme_reach(filtered_profiles_job(spark, data_dir))


def scheme_reach_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheme_reach_by_state(filtered_profiles_job(spark, data_dir))


def recommend_filtered_job(spark: SparkSession, data_dir: str, generator=None,
                           prompts_target: str | None = None, answers_target: str | None = None) -> DataFrame:
    """Filtered recommendation for every profile.

    Writes the prompts keyed by profile_id and prompt hash; sends them to ``generator`` only when
    one is supplied (each prompt once, see ``generate_once``). Returns the stored recommendations.
    """
    index, encoder = _index(spark, data_dir)
    recs = recommend_filtered(filtered_profiles(store_alike(read_table(spark, data_dir, "profiles"), "profiles"), index, encoder))
    prompts_target = prompts_target or scratch_path(spark, "filtered-prompts")
    save_table(recs.select("profile_id", prompt_hash().alias("prompt_hash"), "prompt"), prompts_target)
    if generator is not None:
        generate_once(spark.read.parquet(prompts_target).select("profile_id", "prompt"), generator,
                      answers_target or scratch_path(spark, "filtered-answers"), ["profile_id"])
    # The hits behind ``recs`` are stored, so returning the plan (rather than reading the wide
    # prompt table back) only repeats a broadcast join and per-row expressions.
    return recs


def recommend_direct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    index, encoder = _index(spark, data_dir)
    return recommend_direct(read_table(spark, data_dir, "requests"), index, encoder)


def recommend_requests_job(spark: SparkSession, data_dir: str, generator=None,
                           answers_target: str | None = None) -> DataFrame:
    """Answer every filtered or direct request; answers are written keyed by request_id.

    Prompts are built (and sent, once each) only when a generator is supplied.
    """
    index, encoder = _index(spark, data_dir)
    answers = answer_requests(read_table(spark, data_dir, "requests"), index, encoder)
    answers_target = answers_target or scratch_path(spark, "request-answers")
    keep = ["request_id", "mode", "n_schemes", "scheme_ids", "context"]
    save_table(answers.select(*keep, *(["prompt"] if generator is not None else [])), answers_target)
    stored = spark.read.parquet(answers_target)
    if generator is not None:
        generate_once(stored.select("request_id", "prompt"), generator,
                      scratch_path(spark, "request-replies"), ["request_id"], on_error="capture")
    return stored.select(*keep)


def render_prompts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prompt the service would send: profiles in the filtered template, requests in their
    own preset's template, and direct requests also in the short template."""
    index, encoder = _index(spark, data_dir)
    people = store_alike(read_table(spark, data_dir, "profiles"), "profiles")
    profiles = recommend_filtered(filtered_profiles(people, index, encoder)).select(
        F.lit("profile").alias("source"), F.col("profile_id").alias("id"), F.lit("filtered").alias("template"),
        "context", "prompt")
    # The search behind the answers is stored once inside answer_requests; both uses below only
    # re-run the cheap join and projection, so the large prompt texts are never stored twice.
    answers = answer_requests(read_table(spark, data_dir, "requests"), index, encoder)
    own = answers.select(F.lit("request").alias("source"), F.col("request_id").alias("id"),
                         F.col("mode").alias("template"), "context", "prompt")
    short = (answers.where(F.col("mode") == "direct")
             .select(F.lit("request").alias("source"), F.col("request_id").alias("id"),
                     F.lit("short").alias("template"), "context", render_prompt("short").alias("prompt")))
    return profiles.unionByName(own).unionByName(short)


def generate_answers_job(spark: SparkSession, data_dir: str, generator=None) -> DataFrame:
    """Filtered-preset prompts sent to the generator (default: the offline template generator);
    a failed call fails the job."""
    recs = recommend_filtered_job(spark, data_dir)
    gen = generator or TemplateGenerator()
    return materialize(generate(recs.select("profile_id", "n_schemes", "prompt"), gen, on_error="raise"), "replies")


def capture_generation_errors_job(spark: SparkSession, data_dir: str, generator=None) -> DataFrame:
    """Direct-preset prompts sent to the generator; a failed call becomes that request's error.

    Each prompt is sent once, however often the result is read.
    """
    recs = recommend_direct_job(spark, data_dir).drop("error")
    gen = generator or TemplateGenerator()
    return materialize(generate(recs.select("request_id", "scheme_ids", "prompt"), gen, on_error="capture"), "replies")


# --- DuckDB SQL stating the same results independently; the tests compare the jobs with it -------

# Unicode white space (the set Java's (?U)\s matches), for splitting keyword text.
_WHITESPACE_RE = r"[\t\n\x0B\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_BLANK_RE = r"^[\t\n\x0B\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$"


def _keywords_sql() -> str:
    return (f"list_filter(string_split_regex(lower(concat_ws(' ', occupation, state, category, gender, "
            f"CAST(CAST(trunc(income) AS BIGINT) AS VARCHAR))), '{_WHITESPACE_RE}'), lambda w: length(w) > 3)")


def _people_sql(source: str, key: str) -> str:
    return f"""SELECT {key} AS pk, name, occupation, state, income, category, gender, age,
         concat_ws(' ', coalesce(occupation, ''), coalesce(state, ''), 'government scheme benefits') AS qf,
         concat_ws(' ', coalesce(occupation, ''), coalesce(state, ''), 'government scheme') AS qd,
         {_keywords_sql()} AS kws
  FROM {source}"""


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _prompt_sql(template: list[str], context: str = "context") -> str:
    fields = {
        "name": f"CASE WHEN name IS NULL OR regexp_matches(name, '{_BLANK_RE}') THEN 'User' ELSE name END",
        "income": ("coalesce(CASE WHEN income = floor(income) THEN CAST(CAST(trunc(income) AS BIGINT) AS VARCHAR) || '.0' "
                   "ELSE CAST(income AS VARCHAR) END, 'not given')"),
        "age": "coalesce(CAST(age AS VARCHAR), 'not given')",
        "context": f"coalesce({context}, '')",
    }
    parts = [fields.get(p, f"coalesce({p}, 'not given')") if p in _FIELDS else _sql_literal(p) for p in template]
    return " || ".join(parts)


def _gated_sql(people: str) -> str:
    return f"""{hashed_top_k_sql(people, 'qf', 'qf', FILTERED_K, 'top_f')},
retrieved AS (
  SELECT p.pk, t.rank AS orig_rank, t.scheme_id, t.score, i.scheme_name, i.category, i.level,
         i.eligibility, i.benefits, i.application, t.score > {SCORE_THRESHOLD} AS ps,
         len(list_filter(p.kws, lambda w: contains(lower(i.eligibility), w)
                                          OR contains(lower(i.category), w))) > 0 AS pkw
  FROM {people} p JOIN top_f t ON t.qk = p.qf JOIN idx i ON i.rid = t.rid),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pk ORDER BY orig_rank) AS rank
                 FROM retrieved WHERE ps OR pkw) WHERE rank <= {MAX_SCHEMES})"""


_DETAILED_BLOCK_SQL = (
    "chr(10) || 'Scheme ' || CAST(rank AS VARCHAR) || ': ' || scheme_name || chr(10) || 'Category: ' || category"
    " || ' | Level: ' || level || chr(10) || 'Eligibility: ' || left(eligibility, 300) || chr(10)"
    " || 'Benefits: ' || left(benefits, 300) || chr(10) || 'How to Apply: ' || left(application, 200)"
    " || chr(10) || '---'")
_COMPACT_BLOCK_SQL = ("chr(10) || '- ' || scheme_name || ': Eligibility: ' || left(eligibility, 200)"
                      " || ' | Benefits: ' || left(benefits, 200)")

_PROFILES_CTES = f"{HASHED_INDEX_CTES}, people AS ({_people_sql('profiles', 'profile_id')})"
FILTERED_PROFILE_CTES = f"{_PROFILES_CTES}, {_gated_sql('people')}"

PROFILE_QUERIES_SQL = f"""
WITH people AS ({_people_sql('profiles', 'profile_id')})
SELECT pk AS profile_id, qf AS query_filtered, qd AS query_direct, kws AS keywords FROM people
"""

VALIDATE_PROFILES_SQL = f"""
SELECT profile_id, list_filter([{FORM_ERRORS_SQL}], lambda e: e IS NOT NULL) AS errors,
       CAST(coalesce(age, 30) AS INTEGER) AS age_filled, CAST(coalesce(income, 80000) AS DOUBLE) AS income_filled
FROM profiles
"""

PROFILE_FILTER_HITS_SQL = f"""
WITH {FILTERED_PROFILE_CTES}
SELECT pk AS profile_id, CAST(rank AS INTEGER) AS rank, CAST(orig_rank AS INTEGER) AS orig_rank, scheme_id,
       scheme_name, score, CASE WHEN ps THEN 'score' ELSE 'keyword' END AS passed_on
FROM kept
"""

FILTER_OUTCOME_COUNTS_SQL = f"""
WITH {FILTERED_PROFILE_CTES}
SELECT p.pk AS profile_id,
       CAST(count(r.pk) AS INTEGER) AS n_retrieved,
       CAST(count(r.pk) FILTER (WHERE r.ps) AS INTEGER) AS n_pass_score,
       CAST(count(r.pk) FILTER (WHERE NOT r.ps AND r.pkw) AS INTEGER) AS n_pass_keyword_only,
       CAST(count(r.pk) FILTER (WHERE NOT r.ps AND NOT r.pkw) AS INTEGER) AS n_dropped,
       CAST(least({MAX_SCHEMES}, count(r.pk) FILTER (WHERE r.ps OR r.pkw)) AS INTEGER) AS n_final
FROM people p LEFT JOIN retrieved r ON r.pk = p.pk
GROUP BY p.pk
"""

EXPLAIN_MATCHES_SQL = rf"""
WITH {FILTERED_PROFILE_CTES}
SELECT k.pk AS profile_id, CAST(k.rank AS INTEGER) AS rank, k.scheme_id,
       list_filter(list_filter(p.kws, lambda w, i: list_position(p.kws, w) = i),
                   lambda w: contains(lower(k.eligibility), w) OR contains(lower(k.category), w)) AS matched_keywords,
       CASE WHEN k.score > {SCORE_THRESHOLD} THEN 'similarity' ELSE 'keyword' END AS reason,
       coalesce(left(regexp_extract(k.application, '^([^\r\n]*)', 1), {APPLY_STEP_LIMIT}), '') AS apply_step
FROM kept k JOIN people p ON p.pk = k.pk
"""

RECOMMEND_FILTERED_SQL = f"""
WITH {FILTERED_PROFILE_CTES},
ctx AS (SELECT pk, string_agg({_DETAILED_BLOCK_SQL}, '' ORDER BY rank) AS context,
               list(scheme_id ORDER BY rank) AS ids, count(*) AS n
        FROM kept GROUP BY pk),
base AS (SELECT p.*, coalesce(c.context, '') AS context, coalesce(c.ids, []::BIGINT[]) AS scheme_ids,
                CAST(coalesce(c.n, 0) AS INTEGER) AS n_schemes
         FROM people p LEFT JOIN ctx c ON c.pk = p.pk)
SELECT pk AS profile_id, n_schemes, scheme_ids, context, {_prompt_sql(FILTERED_TEMPLATE)} AS prompt FROM base
"""

BENEFIT_TOTAL_SQL = f"""
WITH {FILTERED_PROFILE_CTES},
amounts AS ({EXTRACT_BENEFIT_AMOUNTS_SQL})
SELECT p.pk AS profile_id, CAST(count(k.scheme_id) AS INTEGER) AS n_schemes,
       CAST(count(a.annual_amount) AS INTEGER) AS n_priced,
       CAST(coalesce(sum(a.annual_amount), 0) AS DECIMAL(18, 2)) AS total_annual
FROM people p LEFT JOIN kept k ON k.pk = p.pk LEFT JOIN amounts a ON a.scheme_id = k.scheme_id
GROUP BY p.pk
"""

SCHEME_REACH_SQL = f"""
WITH {FILTERED_PROFILE_CTES}
SELECT scheme_id, count(DISTINCT pk) AS n_profiles, count(*) AS n_hits, CAST(min(rank) AS INTEGER) AS best_rank,
       count(*) FILTER (WHERE ps) AS n_on_score
FROM kept GROUP BY scheme_id
"""

SCHEME_REACH_BY_STATE_SQL = f"""
WITH {FILTERED_PROFILE_CTES}
SELECT p.state, k.scheme_id, count(DISTINCT k.pk) AS n_profiles, count(*) AS n_hits,
       CAST(min(k.rank) AS INTEGER) AS best_rank, count(*) FILTER (WHERE k.ps) AS n_on_score
FROM kept k JOIN people p ON p.pk = k.pk
GROUP BY p.state, k.scheme_id
"""

_REQUESTS_CTES = f"""{HASHED_INDEX_CTES},
reqs AS (
  SELECT request_id, lower(trim(any_value(mode))) AS mode, any_value(name) AS name,
         any_value(occupation) AS occupation, any_value(state) AS state, any_value(income) AS income,
         any_value(category) AS category, any_value(gender) AS gender, any_value(age) AS age
  FROM requests GROUP BY request_id),
dpeople AS ({_people_sql("(SELECT * FROM reqs WHERE mode = 'direct')", 'request_id')}),
{hashed_top_k_sql('dpeople', 'qd', 'qd', DIRECT_K, 'top_d')},
dctx AS (SELECT pk, string_agg({_COMPACT_BLOCK_SQL}, '' ORDER BY rank) AS context,
                list(scheme_id ORDER BY rank) AS ids
         FROM (SELECT p.pk, t.rank, t.scheme_id, i.scheme_name, i.eligibility, i.benefits
               FROM dpeople p JOIN top_d t ON t.qk = p.qd JOIN idx i ON i.rid = t.rid)
         GROUP BY pk),
direct AS (SELECT p.*, coalesce(c.context, '') AS context, coalesce(c.ids, []::BIGINT[]) AS scheme_ids
           FROM dpeople p LEFT JOIN dctx c ON c.pk = p.pk)"""

RECOMMEND_DIRECT_SQL = f"""
WITH {_REQUESTS_CTES}
SELECT pk AS request_id, scheme_ids, context, {_prompt_sql(DIRECT_TEMPLATE)} AS prompt, NULL::VARCHAR AS error
FROM direct
"""

RECOMMEND_REQUESTS_SQL = f"""
WITH {_REQUESTS_CTES},
people AS ({_people_sql("(SELECT * FROM reqs WHERE mode = 'filtered')", 'request_id')}),
{_gated_sql('people')},
ctx AS (SELECT pk, string_agg({_DETAILED_BLOCK_SQL}, '' ORDER BY rank) AS context,
               list(scheme_id ORDER BY rank) AS ids
        FROM kept GROUP BY pk)
SELECT p.pk AS request_id, 'filtered' AS mode, CAST(len(coalesce(c.ids, []::BIGINT[])) AS INTEGER) AS n_schemes,
       coalesce(c.ids, []::BIGINT[]) AS scheme_ids, coalesce(c.context, '') AS context
FROM people p LEFT JOIN ctx c ON c.pk = p.pk
UNION ALL
SELECT pk, 'direct', CAST(len(scheme_ids) AS INTEGER), scheme_ids, context FROM direct
"""
