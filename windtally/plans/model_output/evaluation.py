"""The whole evaluation of a study, from archives to fleet profits, resumable after a stop."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import prices, profit
from windtally.operators.revisions import content_digest, row_digest
from windtally.operators.tidy import filter_scenarios
from windtally.plans.model_output import steps
from windtally.plans.study_data import StudyData
from windtally.runtime import files
from windtally.runtime.scratch import staging_step
from windtally.sinks.output import Output
from windtally.sinks.tables import Spread, write_table
from windtally.sources.archives import (
    ARCHIVE_PREFIX,
    UnpackedArchives,
    read_archives,
    result_archives,
)
from windtally.sources.folders import study_files
from windtally.sources.result_files import PLANT_RESULTS, REGION_RESULTS
from windtally.sources.schemas import to_ddl
from windtally.sources.tables import (
    build_partition_folder,
    read_scenarios,
    create_scenario_df,
    create_string_df,
)
from windtally.study import STUDY_YEARS, Scenarios, YearRange

PRICES, PLANTS, FLEETS = STAGES = ("prices", "plants", "fleets")

_STAGE_TABLES = {
    PRICES: "evaluated_prices",
    PLANTS: "plant_profits",
    FLEETS: "fleet_profits",
}
_STAGE_SCHEMAS = {
    PRICES: to_ddl(steps.ARCHIVE_PRICE_COLUMNS),
    PLANTS: profit.PLANT_PROFIT_SCHEMA,
    FLEETS: profit.FLEET_PROFIT_SCHEMA,
}
_UPSTREAM_STAGES = {PLANTS: PRICES, FLEETS: PLANTS}
_STAGE_LAYOUTS = {PRICES: REGION_RESULTS, PLANTS: PLANT_RESULTS}


def study_evaluation_run(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    scenarios: Scenarios = None,
    years: YearRange | None = None,
    archive_prefix: str = ARCHIVE_PREFIX,
    scenarios_per_step: int = 500,
) -> DataFrame:
    """Run the stages prices, plants and fleets for every scenario, and return the fleet profits.

    Each stage reads the stored output of the one before. Run again on the same ``out_dir``, the job
    keeps what is finished, unless archives, lookup tables or years have changed. Scenarios pass
    through the stages ``scenarios_per_step`` at a time, which bounds what a stop can cost. The
    report ``stage_status`` tells what was ``computed``, ``kept`` or skipped for ``missing_input``.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}"
        )
    study = StudyData(spark, data_dir)
    found = study_files(spark, data_dir, files_dir, scenarios)
    expected = steps.get_expected_scenarios(found, scenarios)
    versions = _compute_input_versions(
        result_archives(found, archive_prefix), expected, study, years
    )
    labels = sorted(versions)
    run = _EvaluationStore(
        study, found, Output(spark, out_dir), versions, years, archive_prefix
    )
    outcomes = []
    for start in range(0, len(labels), scenarios_per_step):
        outcomes += run.advance(labels[start : start + scenarios_per_step], stages)
    with run.out as out:
        out.report(
            "stage_status",
            create_string_df(spark, ["scenario", "stage", "outcome"], outcomes),
        )
    return run.stored(FLEETS, run.finished(FLEETS, labels))


def _compute_input_versions(
    archives: DataFrame, expected: DataFrame, study: StudyData, years: YearRange | None
) -> dict[str, str | None]:
    """Per scenario folder, a digest of all that its results depend on; none without archives."""
    lookups = [
        study.table(name) for name in ("low_cut_factors", "plants", "market_regions")
    ]
    settings = F.concat(
        F.lit(f"/{list(years or ())}/"), content_digest(*lookups).scalar()
    )
    digests = archives.groupBy("scenario").agg(
        row_digest("file_path", "modified_at").alias("own")
    )
    folders = expected.join(digests, "scenario", "left")
    return dict(folders.select("scenario", F.md5(F.concat("own", settings))).collect())


@dataclass(frozen=True)
class _EvaluationStore:
    """The stored stages of an evaluation.

    A scenario's folder gets a mark with the version of its inputs once Spark has committed its
    files. Replacing the folder takes the mark with it, so half-written output never counts.
    """

    study: StudyData
    found: DataFrame
    out: Output
    versions: dict[str, str | None]
    years: YearRange | None
    archive_prefix: str

    def advance(
        self, scenarios: list[str], stages: Sequence[str]
    ) -> list[tuple[str, str, str]]:
        """Do what is still to do for some scenarios, all of them in one Spark job per stage."""
        open_work = {
            stage: sorted(set(scenarios) - set(self.finished(stage, scenarios)))
            for stage in STAGES
            if stage in stages
        }
        outcomes = []
        with staging_step(), self.out:
            archives = self._unpack(open_work)
            for stage, unfinished in open_work.items():
                ready = self._with_input(stage, unfinished)
                if ready:
                    self._store(stage, ready, self._compute(stage, ready, archives))
                outcome = (
                    dict.fromkeys(scenarios, "kept")
                    | dict.fromkeys(unfinished, "missing_input")
                    | dict.fromkeys(ready, "computed")
                )
                outcomes += [
                    (scenario, stage, outcome[scenario]) for scenario in scenarios
                ]
        return outcomes

    def finished(self, stage: str, scenarios: list[str]) -> list[str]:
        """Those of the scenarios that the stage has stored for their present inputs."""
        marks = [self._mark(stage, scenario) for scenario in scenarios]
        present = files.parallel_map(partial(files.exists, self.study.spark), marks)
        return list(compress(scenarios, present))

    def stored(self, stage: str, scenarios: list[str]) -> DataFrame:
        """The stored output of a stage for some scenarios."""
        path = self.out.path(_STAGE_TABLES[stage])
        return read_scenarios(self.study.spark, path, scenarios, _STAGE_SCHEMAS[stage])

    def _with_input(self, stage: str, scenarios: list[str]) -> list[str]:
        if stage == PRICES:
            return [
                scenario
                for scenario in scenarios
                if self.versions[scenario] is not None
            ]
        return self.finished(_UPSTREAM_STAGES[stage], scenarios)

    def _unpack(self, open_work: dict[str, list[str]]) -> UnpackedArchives | None:
        """Open the archives once for both stages that read them."""
        stages = [stage for stage in _STAGE_LAYOUTS if open_work.get(stage)]
        if not stages:
            return None
        scenarios = sorted(
            {scenario for stage in stages for scenario in open_work[stage]}
        )
        layouts = [_STAGE_LAYOUTS[stage] for stage in stages]
        found = filter_scenarios(self.found, scenarios)
        archives = read_archives(found, layouts, self.years, self.archive_prefix)
        expected = create_scenario_df(self.study.spark, scenarios)
        self.out.side_table(
            "archive_problems",
            archives.problems(expected),
            ["scenario"],
            fmt="csv",
            covering=expected,
        )
        return archives

    def _compute(
        self, stage: str, scenarios: list[str], archives: UnpackedArchives
    ) -> DataFrame:
        if stage == PRICES:
            return steps.archive_prices(archives, self.study, self.years or STUDY_YEARS)
        previous = self.stored(_UPSTREAM_STAGES[stage], scenarios)
        if stage == PLANTS:
            dispatch = steps.read_archive_dispatch(archives, self.study, self.years)
            return self.study.described(profit.plant_profits(dispatch, previous))
        return profit.fleet_profits(previous)

    def _store(self, stage: str, scenarios: list[str], rows: DataFrame) -> None:
        spark = self.study.spark
        order = [name for name in prices.PRICE_ORDER if name in rows.columns]
        path = self.out.path(_STAGE_TABLES[stage])
        covered = create_scenario_df(spark, scenarios)
        spread = Spread.BY_SIZE if stage == PRICES else Spread.TOTALS
        rows = filter_scenarios(rows, scenarios)
        write_table(rows, path, ["scenario"], order, covering=covered, spread=spread)
        marks = [self._mark(stage, scenario) for scenario in scenarios]
        files.parallel_map(partial(files.touch, spark), marks)

    def _mark(self, stage: str, scenario: str) -> str:
        folder = build_partition_folder(
            self.out.path(_STAGE_TABLES[stage]), "scenario", scenario
        )
        return f"{folder}/_FINISHED_{self.versions[scenario]}"
