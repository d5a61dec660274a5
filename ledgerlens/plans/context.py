"""Shared building blocks of the spending jobs over one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import attribution, ledger, peers, roster, rollups
from ledgerlens.sources.tables import SpendingInputs


class SpendingJob:
    """Lazy DataFrames of one attribution run.

    Nothing executes until a result is written or collected, so each query
    pays only for the steps it uses, and Catalyst prunes the ledger columns it
    never reads.  Validation of the crosswalk and roster (a small action over
    the dimension tables) runs once, when attribution is first needed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, validate: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs = SpendingInputs.load(spark, data_dir)
        self._validate = validate
        self._validated = False
        self.alias_rows: int | None = None

    def validate(self) -> None:
        """Check the crosswalk and roster once; remember the crosswalk size."""
        if self._validate and not self._validated:
            self.alias_rows = roster.require_valid_attribution_inputs(self.inputs.aliases, self.inputs.buildings)
            self._validated = True

    @cached_property
    def current(self) -> DataFrame:
        return ledger.current_ledger(self.inputs.payments)

    @cached_property
    def bills(self) -> DataFrame:
        """The current ledger with all lines of a voucher in one partition."""
        return ledger.current_ledger(self.inputs.payments, by=["voucher"])

    @cached_property
    def department(self) -> DataFrame:
        return ledger.department_lines(self.current)

    @cached_property
    def scoped(self) -> DataFrame:
        return ledger.scope_school_lines(self.current)

    @cached_property
    def roster(self) -> DataFrame:
        return roster.clean_roster(self.inputs.buildings)

    @cached_property
    def attributed(self) -> DataFrame:
        self.validate()
        return attribution.attribute_lines(
            self.scoped, self.inputs.aliases, self.inputs.buildings, self.alias_rows
        )

    @cached_property
    def resolved(self) -> DataFrame:
        """Scoped lines with the attributed school, NULL where attribution misses."""
        self.validate()
        dim = attribution.validated_dimension(self.inputs.aliases, self.inputs.buildings, self.alias_rows)
        return self.scoped.join(dim.select("program", "school"), "program", "left")

    @cached_property
    def delivered(self) -> DataFrame:
        """Every delivered ledger row, older versions too, with its school or NULL."""
        self.validate()
        dim = attribution.validated_dimension(self.inputs.aliases, self.inputs.buildings, self.alias_rows)
        found = self.inputs.payments.join(dim.select("program", F.col("school").alias("_school")), "program", "left")
        scoped = ledger.in_department() & ledger.is_school_program()
        return found.withColumn("school", F.when(scoped, F.col("_school"))).drop("_school")

    @cached_property
    def summary(self) -> DataFrame:
        return rollups.school_summary(self.attributed)

    @cached_property
    def yearly(self) -> DataFrame:
        return rollups.yearly_costs(self.attributed)

    @cached_property
    def monthly(self) -> DataFrame:
        return rollups.monthly_costs(self.attributed)

    @cached_property
    def categories(self) -> DataFrame:
        return rollups.category_costs(self.attributed)

    @cached_property
    def normalized(self) -> DataFrame:
        return peers.normalize_categories(self.categories)

    def attributed_table(self) -> DataFrame:
        return self.attributed.select(*attribution.ATTRIBUTED_COLUMNS)
