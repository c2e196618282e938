"""The two end-to-end monthly pipelines, which process a month's archives through every layer.

Stages run in order, and the first failure aborts the run. To resume, rerun the month.
"""

from collections.abc import Sequence

from chesslake.months import validate_months
from chesslake.operators.curation import QuizRules
from chesslake.operators.sampling import SamplingConfig
from chesslake.plans import analysis, ingest, publish, quiz
from chesslake.sources.lake import Lake


def run_month(lake: Lake, month: str) -> None:
    """Process one ``yyyy-MM`` month into bronze text, silver games and gold analyses."""
    run_months(lake, [month])


def run_months(lake: Lake, months: Sequence[str]) -> None:
    """Like :func:`run_month`, but process several months together so they share the cluster."""
    months = validate_months(months)
    ingest.decompress_to_bronze(lake, months)
    ingest.parse_to_silver(lake, ingest.bronze_text(lake, months), months)
    analysis.analyze_to_gold(lake, months)


def run_quiz_month(
    lake: Lake,
    month: str,
    rules: QuizRules = QuizRules(),
    balance: SamplingConfig = SamplingConfig(),
) -> None:
    """Curate and sample one ``yyyy-MM`` month, then publish its documents and keys."""
    run_quiz_months(lake, [month], rules, balance)


def run_quiz_months(
    lake: Lake,
    months: Sequence[str],
    rules: QuizRules = QuizRules(),
    balance: SamplingConfig = SamplingConfig(),
) -> None:
    """Like :func:`run_quiz_month`, but process several months together so they share the cluster."""
    months = validate_months(months)
    ingest.decompress_to_bronze(lake, months)
    ingest.curate_to_silver(lake, ingest.bronze_text(lake, months), months, rules)
    quiz.sample_to_gold(lake, lake.curated.read(months), months, balance)
    # Publish documents before keys, so the application never picks an id that is not stored yet.
    publish.publish_months(lake, months)
    quiz.consolidate_keys(lake)
