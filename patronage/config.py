"""Parameters of the jobs, as frozen dataclasses with the production defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class WindowParams:
    """Lengths, in days, of the observation, gap and prediction windows.

    For a cutoff ``c`` at midnight the windows are half-open:
    observation ``[c - observation_days, c)``, gap ``[c, c + gap_days)`` and
    prediction ``[c + gap_days, c + gap_days + prediction_days)``.
    Cutoffs on the rolling grid are ``step_days`` apart.
    """

    observation_days: int = 180
    gap_days: int = 14
    prediction_days: int = 90
    step_days: int = 30
    recent_horizons: tuple[int, ...] = (30, 90)

    @property
    def horizon_days(self) -> int:
        """Days from a cutoff to the end of its prediction window."""
        return self.gap_days + self.prediction_days


@dataclass(frozen=True)
class SplitParams:
    """How the cutoffs of a panel are split in time into training and test."""

    train_share: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class CampaignParams:
    """Budget, cost, capacity and economics of a retention campaign."""

    budget: float = 500.0
    cost_per_customer: float = 1.0
    max_customers: int = 2000
    save_rate: float = 0.15
    w_loss: float = 0.7
    w_clv: float = 0.3
    preview_rows: int = 20

    def validate(self) -> None:
        """Raise ``ValueError``, naming the values at fault, for a campaign that cannot be planned."""
        allowed = {"budget": self.budget >= 0, "cost_per_customer": self.cost_per_customer > 0,
                   "max_customers": self.max_customers > 0, "save_rate": 0 <= self.save_rate <= 1}
        faulty = {name: getattr(self, name) for name, right in allowed.items() if not right}
        if faulty:
            raise ValueError(f"a campaign cannot be planned with {faulty}")

    def target_count(self) -> int:
        """Number of customers the campaign can contact.

        ``min(capacity, budget // cost)``: the floor division is taken in
        double precision, as Python does it, so ``1.0 // 0.1`` gives 9. An
        infinite budget leaves the capacity as the only limit.
        """
        self.validate()
        affordable = self.budget // self.cost_per_customer
        return int(affordable) if affordable < self.max_customers else int(self.max_customers)


#: Loss weights compared by the weight sweep, each blended with ``1 - w``.
SWEEP_LOSS_WEIGHTS: tuple[float, ...] = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.0)


@dataclass(frozen=True)
class BoostingParams:
    """Size of a boosted-tree model."""

    max_iter: int = 200
    max_depth: int = 4
    step_size: float = 0.1
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    max_bins: int = 32
    min_instances_per_node: int = 1
    seed: int = 42


CHURN_BOOSTING = BoostingParams()
REVENUE_BOOSTING = BoostingParams(
    max_iter=100, step_size=0.08, subsampling_rate=1.0, feature_subset="all",
    max_bins=255, min_instances_per_node=20,
)


@dataclass(frozen=True)
class ModelParams:
    """Models trained by the training jobs."""

    churn: BoostingParams = field(default_factory=lambda: CHURN_BOOSTING)
    revenue: BoostingParams = field(default_factory=lambda: REVENUE_BOOSTING)
    calibration_folds: int = 3
    logistic_c: float = 1.0
