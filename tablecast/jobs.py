"""Registry of the library's jobs. Each job takes ``(spark, input_dir)``."""

from tablecast.plans.forecast.boosted import (
    boosted_forecast_backtest,
    boosted_trees_fit,
    boosting_custom_search,
    boosting_grid_search,
    boosting_random_search,
    boosting_rounds_cv,
    boosting_split_importance,
)
from tablecast.plans.forecast.features import (
    forecast_backtest_features,
    forecast_extra_features,
    forecast_history_features,
    forecast_request_features,
)
from tablecast.plans.forecast.requests import request_id_parse
from tablecast.plans.forecast.scaling import (
    forecast_feature_scaler,
    request_features_standardized,
)
from tablecast.plans.forecast.stores import store_category_codes, store_weekday_profile
from tablecast.plans.passengers.cleaning import (
    category_codes_extend,
    passenger_first_seen_codes,
    passenger_minmax_scaling,
    passenger_mode_imputation,
    passenger_name_titles,
)
from tablecast.plans.passengers.features import (
    new_passenger_features,
    passenger_feature_vectors,
    passenger_features,
)
from tablecast.plans.passengers.profile import (
    passenger_column_modes,
    passenger_first_rows,
    passenger_missing_counts,
    passenger_vocabulary_approx,
)
from tablecast.plans.passengers.splits import (
    passenger_contiguous_folds,
    passenger_holdout_split,
)
from tablecast.plans.reservations.bookings import (
    booking_median_approx,
    booking_weekday_profile,
    crosswalk_coverage,
    reservation_holdout_approx,
)
from tablecast.plans.reservations.totals import (
    reservation_daily_rollup,
    reservation_lead_times,
)
from tablecast.plans.survival.baselines import (
    fare_precision_recall_points,
    fare_roc_points,
    fare_roc_points_approx,
    rule_classifier_accuracy,
)
from tablecast.plans.survival.comparison import classifier_comparison
from tablecast.plans.survival.forest import (
    forest_feature_sweep,
    forest_impurity_importance,
    forest_oob_predictions,
    forest_test_curves,
    new_passenger_scoring,
    survival_forest_classifier,
)
from tablecast.plans.survival.svm import (
    survival_linear_svm,
    svm_cost_search,
    svm_linear_weights,
    svm_probability_calibration,
)
from tablecast.plans.visits.baselines import (
    backtest_store_errors,
    baseline_forecast_errors,
    baseline_statistic_search,
    measured_vs_predicted,
)
from tablecast.plans.visits.history import visit_calendar_features, visit_first_rows
from tablecast.plans.visits.splits import (
    visit_holdout_split,
    visit_minibatches,
    visit_shuffled_folds,
)
from tablecast.streaming.landing import csv_landing_stream
from tablecast.streaming.statistics import (
    forecast_error_stream,
    reservation_rollup_stream,
    weekday_stats_stream,
)

__all__ = [
    "backtest_store_errors",
    "baseline_forecast_errors",
    "baseline_statistic_search",
    "booking_median_approx",
    "booking_weekday_profile",
    "boosted_forecast_backtest",
    "boosted_trees_fit",
    "boosting_custom_search",
    "boosting_grid_search",
    "boosting_random_search",
    "boosting_rounds_cv",
    "boosting_split_importance",
    "category_codes_extend",
    "classifier_comparison",
    "crosswalk_coverage",
    "csv_landing_stream",
    "fare_precision_recall_points",
    "fare_roc_points",
    "fare_roc_points_approx",
    "forecast_backtest_features",
    "forecast_error_stream",
    "forecast_extra_features",
    "forecast_feature_scaler",
    "forecast_history_features",
    "forecast_request_features",
    "forest_feature_sweep",
    "forest_impurity_importance",
    "forest_oob_predictions",
    "forest_test_curves",
    "measured_vs_predicted",
    "new_passenger_features",
    "new_passenger_scoring",
    "passenger_column_modes",
    "passenger_contiguous_folds",
    "passenger_feature_vectors",
    "passenger_features",
    "passenger_first_rows",
    "passenger_first_seen_codes",
    "passenger_holdout_split",
    "passenger_minmax_scaling",
    "passenger_missing_counts",
    "passenger_mode_imputation",
    "passenger_name_titles",
    "passenger_vocabulary_approx",
    "request_features_standardized",
    "request_id_parse",
    "reservation_daily_rollup",
    "reservation_holdout_approx",
    "reservation_lead_times",
    "reservation_rollup_stream",
    "rule_classifier_accuracy",
    "store_category_codes",
    "store_weekday_profile",
    "survival_forest_classifier",
    "survival_linear_svm",
    "svm_cost_search",
    "svm_linear_weights",
    "svm_probability_calibration",
    "visit_calendar_features",
    "visit_first_rows",
    "visit_holdout_split",
    "visit_minibatches",
    "visit_shuffled_folds",
    "weekday_stats_stream",
]
