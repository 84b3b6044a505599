"""The modelling pipeline for one series, from readings to pressure bands."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mainsight.domain import FIT_KEYS, MODEL_PERIOD
from mainsight.functions.clock import timestamp_ntz_literal
from mainsight.models import bands, fits, prediction, training
from mainsight.models.least_squares import summarise
from mainsight.models.sites import Sites
from mainsight.operators.completeness import get_complete_timestamps
from mainsight.operators.topology import Topology
from mainsight.sources.warehouse import Warehouse
from mainsight.sources.workspace import checkpoint


@dataclass(frozen=True)
class PressureStudy:
    """Pressure modelling pipeline for all networks. Stages are built on first access and reused.

    Attributes:
        series: the 15-minute series used for training and scoring.
        config: the signal sheets, which define how each area's consumption is metered.
        topology: the areas, stations and points.
        balance: the series' stored flow balance; computed from the series if omitted.
        period: exclusive start and end bounds on the timestamps used.
        train_before: optional cutoff; timestamps at or after it are scored but not trained on.
        flow_tolerance: tolerance within which a flow is treated as equal to `min_flow`. Use
            `ZERO_TOLERANCE` for a series that was computed rather than read from storage.
    """

    series: DataFrame
    config: DataFrame
    topology: Topology
    balance: DataFrame | None = None
    period: tuple[datetime, datetime] = MODEL_PERIOD
    train_before: datetime | None = None
    flow_tolerance: float = 0.0

    @classmethod
    def of(
        cls, warehouse: Warehouse, train_before: datetime | None = None
    ) -> "PressureStudy":
        """Create a study from a warehouse's long-term history."""
        topology = Topology.of(warehouse)
        return cls(
            warehouse.history, warehouse.config, topology, train_before=train_before
        )

    @cached_property
    def sites(self) -> Sites:
        """The modelled points and their stations."""
        return Sites.of(self.topology, self.config)

    @cached_property
    def readings(self) -> DataFrame:
        """Site readings at complete timestamps."""
        timestamps = get_complete_timestamps(self.series, period=self.period)
        return self.sites.readings(self.series, timestamps, self.balance)

    @cached_property
    def observations(self) -> DataFrame:
        """Each route's model inputs within the training period."""
        training_readings = self.readings
        if self.train_before is not None:
            training_readings = training_readings.where(
                col("ts") < timestamp_ntz_literal(self.train_before)
            )
        return training.observations(training_readings, self.flow_tolerance)

    @cached_property
    def training_rows(self) -> DataFrame:
        """Each fit's squared flows and pressure drops."""
        return training.training_rows(self.observations)

    @cached_property
    def summaries(self) -> DataFrame:
        """Training data aggregated to one summary row per fit."""
        return summarise(self.training_rows, FIT_KEYS)

    @cached_property
    def models(self) -> DataFrame:
        """The least-squares model of each fit that has training rows."""
        return checkpoint(fits.fit_models(self.summaries))

    @cached_property
    def winners(self) -> DataFrame:
        """The best model per point and regime."""
        return fits.best_fits(self.models, self.topology)

    @cached_property
    def scored(self) -> DataFrame:
        """Measured and predicted pressure per point and complete timestamp, with the input flows."""
        models = prediction.build_model_lookup(self.winners)
        return prediction.predict(self.readings, models, self.flow_tolerance)

    @cached_property
    def predictions(self) -> DataFrame:
        """A checkpoint of the `scored` columns needed to compute the bands."""
        return checkpoint(self.scored.drop("flows", "friction"))

    @cached_property
    def classes(self) -> DataFrame:
        """The predictions, ranked and binned into classes."""
        return bands.assign_prediction_classes(self.predictions)

    @cached_property
    def band_parameters(self) -> DataFrame:
        """Measurement deviation statistics for each class."""
        return checkpoint(bands.band_parameters(self.classes))

    @cached_property
    def bands(self) -> DataFrame:
        """The predictions with their limits and bounds."""
        return bands.with_bands_by_rank(
            self.predictions, self.classes, self.band_parameters
        )
