"""Sending prompts to a text generator on the executors, once per prompt.

A generator is any picklable callable ``prompt -> reply``; if it has a ``setup()`` method, each
Python worker calls it once before the first prompt (to open a client, load a model, ...). Calls
run inside ``mapInPandas``, so the number of partitions bounds how many run at once.

Generation may cost money and may not repeat, while Spark re-runs tasks on retries and on every
action. ``generate_once`` therefore writes replies to a table keyed by the row key and a hash of
the prompt, and only sends prompts that have no stored reply yet.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yojana.sources.tables import save_table, table_exists


class TemplateGenerator:
    """A deterministic, offline generator: it lists the schemes quoted in the prompt's context.

    For runs without a remote model and for tests. With ``max_prompt_chars`` it refuses longer
    prompts the way a model with a bounded context window does.
    """

    name = "template"
    _SCHEME_LINE = re.compile(r"^(?:Scheme \d+: (.*)|- ([^:\n]*): Eligibility:)", re.MULTILINE)

    def __init__(self, max_prompt_chars: int | None = None):
        self.max_prompt_chars = max_prompt_chars

    def __call__(self, prompt: str) -> str:
        if self.max_prompt_chars is not None and len(prompt) > self.max_prompt_chars:
            raise ValueError(f"prompt of {len(prompt)} characters exceeds the limit of {self.max_prompt_chars}")
        names = [a or b for a, b in self._SCHEME_LINE.findall(prompt)]
        if not names:
            return "No matching schemes were found in the catalog for this profile."
        lines = [f"{i}. {n.strip()}: check the eligibility text above and apply as described."
                 for i, n in enumerate(names, 1)]
        return "Schemes to look at:\n" + "\n".join(lines)


def generate(df: DataFrame, generator: Callable[[str], str], prompt_col: str = "prompt",
             on_error: str = "raise", out_col: str = "answer") -> DataFrame:
    """Add ``out_col`` with the generator's reply to each row's prompt.

    ``on_error='raise'`` fails the task (and after Spark's retries, the job) on the first failed
    call; ``'capture'`` adds an ``error`` column with the failure message instead and carries on.
    """
    if on_error not in ("raise", "capture"):
        raise ValueError("on_error must be 'raise' or 'capture'")
    capture = on_error == "capture"
    fields = list(df.schema.fields) + [T.StructField(out_col, T.StringType())]
    if capture:
        fields.append(T.StructField("error", T.StringType()))
    schema = T.StructType(fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        setup = getattr(generator, "setup", None)
        if callable(setup):
            setup()
        for pdf in batches:
            answers, errors = [], []
            for prompt in pdf[prompt_col]:
                if not capture:
                    answers.append(generator(prompt))
                    continue
                try:
                    answers.append(generator(prompt))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"generation failed: {exc}")
            out = pdf.copy()
            out[out_col] = answers
            if capture:
                out["error"] = errors
            yield out

    return df.mapInPandas(run, schema)


def generate_once(prompts: DataFrame, generator, answers_target: str, keys: list[str],
                  prompt_col: str = "prompt", on_error: str = "raise") -> DataFrame:
    """Generate replies only for (keys, prompt hash) not yet in ``answers_target``; append them.

    Returns every stored reply for the given prompts.
    """
    spark = prompts.sparkSession
    keyed = prompts.withColumn("prompt_hash", F.sha2(F.col(prompt_col), 256))
    join_keys = [*keys, "prompt_hash"]
    if table_exists(spark, answers_target):
        done = _answered(spark.read.parquet(answers_target)).select(*join_keys)
        todo = keyed.join(done, join_keys, "left_anti")
    else:
        todo = keyed
    fresh = generate(todo.select(*join_keys, prompt_col), generator, prompt_col, on_error)
    save_table(fresh.drop(prompt_col), answers_target, mode="append")
    stored = spark.read.parquet(answers_target)
    answered = _answered(stored)
    failed = stored.join(answered.select(*join_keys), join_keys, "left_anti").dropDuplicates(join_keys)
    return keyed.join(answered.unionByName(failed), join_keys, "inner")


def _answered(stored: DataFrame) -> DataFrame:
    """Stored replies without the failed calls, which are tried again."""
    return stored.where("error IS NULL") if "error" in stored.columns else stored
