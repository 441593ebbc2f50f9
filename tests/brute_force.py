"""Brute-force reference for registries, serving and explanations, evaluating one request and one subset at a time.

Each public method of :class:`BruteForceReference` returns the expected rows for the query of the same name.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import combinations
from statistics import fmean

from tests.comparing import to_records, run_sql, read_records
from wattloom.queries.features_sql import NOISE_FREE_FEATURES
from wattloom.vocabulary import (
    HISTORY_FEATURES,
    REQUEST_FEATURES,
    TRAINING_FEATURES,
    VALUE_COLUMNS,
)

# Training target column for each well-known model output.
TARGET_OF_OUTPUT = {
    "predicted_occupancy": "avg_occupancy",
    "predicted_temperature": "kitchen_temperature",
    "predicted_humidity": "avg_humidity",
    "predicted_energy": "total_power",
    "predicted_co2": "synthetic_co2",
    "predicted_lighting": "synthetic_lighting",
    "predicted_comfort_index": "synthetic_comfort_index",
    "predicted_anomaly": "synthetic_anomaly",
    "anomaly_score": "synthetic_anomaly",
    "hvac_setpoint": "synthetic_hvac_setpoint",
    "air_quality_index": "synthetic_air_quality",
}


def temporal_features(date) -> dict[str, float]:
    angle = 2 * math.pi * date.weekday() / 7
    is_weekend = float(date.weekday() >= 5)
    return {
        "day_of_week": float(date.weekday()),
        "is_weekend": is_weekend,
        "day_sin": math.sin(angle),
        "day_cos": math.cos(angle),
    }


def exact_shapley_values(n: int, value_fn) -> list[float]:
    """Compute exact Shapley values by evaluating ``value_fn`` on every subset of ``range(n)``."""
    value_fn = cache(value_fn)
    values = [
        sum(
            (value_fn(frozenset(coalition) | {player}) - value_fn(frozenset(coalition)))
            / (n * math.comb(n - 1, size))
            for size in range(n)
            for coalition in combinations(set(range(n)) - {player}, size)
        )
        for player in range(n)
    ]
    return [0.0 if abs(value) < 1e-9 else value for value in values]


def predict_forest(trees: list, scaled_values: list[float], coalition=None) -> float:
    """Return the mean tree prediction. Splits on inputs outside ``coalition`` weight both branches by sample count."""

    def traverse(tree: list, index: int) -> float:
        node = tree[index]
        if node["input_pos"] is None:
            return node["leaf_value"]
        children = node["left_node"], node["right_node"]
        if coalition is None or node["input_pos"] in coalition:
            return traverse(
                tree, children[scaled_values[node["input_pos"]] > node["threshold"]]
            )
        return (
            sum(traverse(tree, child) * tree[child]["samples"] for child in children)
            / node["samples"]
        )

    return sum(traverse(tree, 0) for tree in trees) / len(trees)


class Model:
    def __init__(self, node: dict, position: int, files: dict) -> None:
        def get_property(name: str):
            return node.get(name, {}).get("value")

        self.id, self.position = node["id"], position
        self.name = get_property("name")
        self.type = get_property("modelType")
        self.metrics = get_property("metrics") or {}
        self.inputs = get_property("inputs")
        self.outputs = get_property("outputs")
        for item in self.inputs:
            source_kind = "temporal" if item["source"] == "temporal" else "sensor"
            item["kind"] = "model" if item.get("fromModel") is True else source_kind
        self.output_names = [output["name"] for output in self.outputs]
        depends_on = node.get("dependsOn", {}).get("object", [])
        self.explicit = {depends_on} if isinstance(depends_on, str) else set(depends_on)
        self.implicit = {
            i["source"]
            for i in self.inputs
            if i["kind"] == "model" and i["source"].startswith("urn:ml:MLModel:")
        }
        self.dependencies = self.explicit | self.implicit
        self.forest_file = get_property("modelPath").split("/")[-1]
        self.scaler_file = (
            get_property("scalerPath") and get_property("scalerPath").split("/")[-1]
        )
        self.forest, self.scaler = files.get(self.forest_file), files.get(
            self.scaler_file
        )

    @property
    def load_status(self) -> str:
        if not self.forest:
            return "forest_missing"
        if not self.forest["trees"] or self.forest["input_count"] != len(self.inputs):
            return "forest_unusable"
        if self.scaler_file and not self.scaler:
            return "scaler_missing"
        if self.scaler and {
            len(self.scaler["centers"] or []),
            len(self.scaler["spreads"] or []),
        } != {len(self.inputs)}:
            return "scaler_unusable"
        return "loaded"

    @property
    def target(self) -> tuple[str | None, str]:
        output = self.output_names[0]
        if output in TARGET_OF_OUTPUT:
            return TARGET_OF_OUTPUT[output], "mapped"
        for name, rule in (output, "same_name"), (
            "synthetic_" + output.replace("predicted_", ""),
            "synthetic",
        ):
            if name in TRAINING_FEATURES:
                return name, rule
        return None, "none"

    @property
    def recorded(self) -> tuple:
        return tuple(
            self.metrics.get(name) for name in ("r2_score", "mae", "trainingSamples")
        )

    def predict(self, values: list[float], coalition=None) -> float:
        if self.scaler:
            values = [
                (v - c) / s
                for v, c, s in zip(
                    values, self.scaler["centers"], self.scaler["spreads"]
                )
            ]
        return predict_forest(self.forest["trees"], values, coalition)


class Registry:
    def __init__(self, row: dict, files: dict) -> None:
        self.id = row["registry_id"]
        self.site = row["site_id"]
        self.name = row["registry_name"]
        try:
            nodes = json.loads(row["json_text"])["@graph"]
        except (ValueError, KeyError, TypeError):
            nodes = None
        self.readable = isinstance(nodes, list)
        nodes = nodes if self.readable else []
        self.id_counts = Counter(
            node["id"] for node in nodes if node["type"] == "MLModel"
        )
        models = {
            node["id"]: Model(node, pos, files)
            for pos, node in enumerate(nodes)
            if node["type"] == "MLModel"
        }
        self.models = dict(sorted(models.items(), key=lambda entry: entry[1].position))
        self.applications = {
            n["id"]: set(n["requiredOutputs"]["value"])
            for n in nodes
            if n["type"] == "MLApplication"
        }
        self.producers = {
            name: model.id
            for model in self.models.values()
            for name in model.output_names
        }
        self.upstream = {
            model.id: self.distances(model.dependencies)
            for model in self.models.values()
        }
        self.on_cycle = {
            model_id
            for model_id, ancestors in self.upstream.items()
            if model_id in ancestors
        }
        self.loadable = {
            model.id for model in self.models.values() if model.load_status == "loaded"
        }
        self.runnable = self.loadable - self.on_cycle

    def distances(self, start_ids, traversable_ids=None) -> dict[str, int]:
        depths, frontier, depth = {}, set(start_ids), 0
        while frontier:
            depths.update(dict.fromkeys(frontier, depth))
            to_expand = frontier & set(
                self.models if traversable_ids is None else traversable_ids
            )
            frontier = {
                dep
                for model_id in to_expand
                for dep in self.models[model_id].dependencies
            } - set(depths)
            depth += 1
        return depths

    def level(self, model_id: str) -> int | None:
        if model_id not in self.models:
            return 0
        if self.on_cycle & set(self.upstream[model_id]):
            return None
        return max(
            (self.level(dep) + 1 for dep in self.models[model_id].dependencies),
            default=0,
        )

    def feeds(self, model: Model, item: dict) -> bool:
        source = (
            self.models.get(item["source"])
            if item["source"] in model.dependencies
            else None
        )
        return source is not None and item.get("attribute") in source.output_names


@dataclass
class ModelRun:
    model: Model
    values: list[float]
    origins: list[str]
    prediction: float

    @property
    def fallbacks(self) -> int:
        return sum(origin != "live" for origin in self.origins)


@dataclass
class RequestResult:
    row: dict
    registry: Registry
    available: set[str]
    wanted: set[str]
    runs: dict[str, ModelRun | None] = field(default_factory=dict)

    def outcome(self, model_id: str) -> tuple[str, float | None, int]:
        run = self.runs.get(model_id)
        if run is None:
            return "unavailable", None, 0
        return (
            "degraded" if run.fallbacks else "complete",
            run.prediction,
            run.fallbacks,
        )

    def reached_by(self, output: str) -> set[str]:
        producer = self.registry.producers.get(output)
        return set(
            self.registry.distances([producer] if producer else [], self.available)
        )

    def fallbacks_among(self, model_ids) -> int:
        return sum(self.outcome(model_id)[2] for model_id in model_ids)


class BruteForceReference:
    def __init__(self, data_dir: str, model_files: list[dict] | None = None) -> None:
        files = defaultdict(dict)
        for file in model_files or read_records(data_dir, "model_files"):
            files[file["registry_id"]][file["file_name"]] = file
        rows = read_records(data_dir, "registries")
        self.registries = {
            row["registry_id"]: Registry(row, files[row["registry_id"]]) for row in rows
        }
        self.models = [
            (registry, model)
            for registry in self.registries.values()
            for model in registry.models.values()
        ]
        self.requests = read_records(data_dir, "prediction_requests")
        self.days = sorted(
            to_records(run_sql(data_dir, NOISE_FREE_FEATURES)),
            key=lambda day: day["obs_date"],
        )
        self.defaults = defaultdict(float)
        for row in read_records(data_dir, "fallback_defaults"):
            candidates = row["domain_default"], row["sensor_default"], 0.0
            self.defaults[row["feature_name"]] = next(
                value for value in candidates if value is not None
            )

    def load_registries(self):
        for r, m in self.models:
            input_names = [item["name"] for item in m.inputs]
            files = (m.forest_file, m.scaler_file)
            yield r.id, m.id, m.position, m.name, m.type, input_names, m.output_names, *files, *m.recorded

    def bind_model_inputs(self):
        features = {
            "sensor": REQUEST_FEATURES,
            "temporal": ("day_of_week", "is_weekend", "day_sin", "day_cos"),
        }
        for r, m in self.models:
            for pos, item in enumerate(m.inputs):
                is_bound = (
                    r.feeds(m, item)
                    if item["kind"] == "model"
                    else item["name"] in features[item["kind"]]
                )
                yield r.id, m.id, pos, item["name"], item["source"], item[
                    "kind"
                ], is_bound, self.defaults[item["name"]]

    def validate_registries(self):
        for r in self.registries.values():
            producer_counts = Counter(
                name for m in r.models.values() for name in set(m.output_names)
            )
            problems = {
                "unreadable": [] if r.readable else [r.name],
                "repeated_id": [
                    model_id for model_id, count in r.id_counts.items() if count > 1
                ],
                "undeclared_dependency": {
                    d for m in r.models.values() for d in m.dependencies
                }
                - set(r.models),
                "cycle": r.on_cycle,
                "shared_output": [
                    name for name, count in producer_counts.items() if count > 1
                ],
                "unproduced_output": set().union(*r.applications.values())
                - set(producer_counts),
            }
            yield from (
                (r.id, problem, subject)
                for problem, subjects in problems.items()
                for subject in subjects
            )

    def model_dependency_edges(self):
        for r, m in self.models:
            yield from (
                (r.id, m.id, d, d in m.explicit, d in m.implicit, d in r.models)
                for d in m.dependencies
            )

    def output_producers(self):
        for r in self.registries.values():
            for name, model_id in r.producers.items():
                unit = [
                    output.get("unit")
                    for output in r.models[model_id].outputs
                    if output["name"] == name
                ][-1]
                yield r.id, name, model_id, unit, sum(
                    name in m.output_names for m in r.models.values()
                )

    def model_levels(self):
        for r in self.registries.values():
            levels = {model_id: r.level(model_id) for model_id in r.models}
            topo_order = sorted(
                (model_id for model_id in r.models if levels[model_id] is not None),
                key=levels.get,
            )
            for model_id, level in levels.items():
                rank = None if level is None else topo_order.index(model_id) + 1
                yield r.id, model_id, level, len(
                    set(r.upstream[model_id]) - {model_id}
                ), rank

    def application_required_models(self):
        for r in self.registries.values():
            for application, outputs in r.applications.items():
                for model_id, distance in r.distances(
                    r.producers[name] for name in outputs & set(r.producers)
                ).items():
                    yield r.id, application, model_id, distance, model_id in r.models

    def model_availability(self):
        for r, m in self.models:
            yield r.id, m.id, m.load_status, (
                len(m.forest["trees"]) if m.id in r.loadable else None
            )

    def missing_model_impact(self):
        for r, m in self.models:
            for missing_id in set(r.upstream[m.id]) - r.loadable - {m.id}:
                yield r.id, missing_id, m.id, r.upstream[m.id][
                    missing_id
                ] + 1, m.id in r.loadable

    def output_feature_lineage(self):
        for r in self.registries.values():
            for output, producer in r.producers.items():
                feature_distances = defaultdict(list)
                for model_id, distance in r.distances([producer]).items():
                    inputs = r.models[model_id].inputs if model_id in r.models else []
                    for name in {
                        item["name"] for item in inputs if item["kind"] == "sensor"
                    }:
                        feature_distances[name].append(distance)
                yield from (
                    (r.id, output, name, len(dists), min(dists))
                    for name, dists in feature_distances.items()
                )

    def resolve_training_targets(self):
        return ((r.id, m.id, m.output_names[0], *m.target) for r, m in self.models)

    def training_sample_counts(self):
        for r in self.registries.values():
            days = [day for day in self.days if r.site in (None, day["site_id"])]
            predictable_rows = {}
            for m in sorted(r.models.values(), key=lambda m: len(r.upstream[m.id])):
                target = m.target[0]
                if r.level(m.id) is None or target is None:
                    yield r.id, m.id, target, (
                        "cyclic" if r.level(m.id) is None else "no_target"
                    ), None
                    continue
                rows = set(range(len(days)))
                for item in m.inputs:
                    if item["kind"] != "model" and item["name"] in TRAINING_FEATURES:
                        rows = {
                            row for row in rows if days[row][item["name"]] is not None
                        }
                    elif item["kind"] == "model" and item["source"] in m.dependencies:
                        rows = rows & predictable_rows.get(item["source"], rows)
                sample_count = sum(days[row][target] is not None for row in rows)
                if sample_count >= 20:
                    predictable_rows[m.id] = rows
                yield r.id, m.id, target, (
                    "trainable" if sample_count >= 20 else "too_few"
                ), sample_count

    def _run(
        self, result: RequestResult, model_id: str, sensors: dict, date, state: dict
    ) -> ModelRun | None:
        if model_id in result.runs or model_id not in result.available:
            return result.runs.setdefault(model_id, None)
        model = result.registry.models[model_id]
        upstream = {
            dep: self._run(result, dep, sensors, date, state)
            for dep in model.dependencies
        }
        values, origins = [], []
        for item in model.inputs:
            live = last_known = None
            if item["kind"] == "temporal":
                live = temporal_features(date).get(item["name"])
            elif item["kind"] == "sensor":
                live = sensors.get(item["name"])
                last_known = state.get(("sensor", item["name"]))
            elif result.registry.feeds(model, item):
                live = upstream[item["source"]] and upstream[item["source"]].prediction
                last_known = state.get(("model", item["source"]))
            candidates = {
                "live": live,
                "last-known": last_known,
                "default": self.defaults[item["name"]],
            }
            origins.append(
                next(
                    origin for origin, value in candidates.items() if value is not None
                )
            )
            values.append(candidates[origins[-1]])
        result.runs[model_id] = ModelRun(model, values, origins, model.predict(values))
        return result.runs[model_id]

    def serve(
        self, order=("requested_at", "request_id"), wanted=None, offline=None
    ) -> list[RequestResult]:
        states, results = defaultdict(dict), []
        empty_registry = Registry(
            {
                "registry_id": None,
                "site_id": None,
                "registry_name": "",
                "json_text": "",
            },
            {},
        )
        for request in sorted(
            self.requests,
            key=lambda row: [row[name] for name in order or ["request_id"]],
        ):
            registry = self.registries.get(request["registry_id"], empty_registry)
            offline_ids = (
                offline(registry) if offline else request["offline_models"] or []
            )
            output_names = set(wanted(registry) if wanted else request["wanted"]) - {
                None
            }
            result = RequestResult(
                request, registry, registry.runnable - set(offline_ids), output_names
            )
            sensors = {
                name: request[name]
                for name in REQUEST_FEATURES
                if request[name] is not None
            }
            state = states[request["site_id"], request["registry_id"]] if order else {}
            for name in output_names & set(registry.producers):
                self._run(
                    result,
                    registry.producers[name],
                    sensors,
                    request["requested_at"],
                    state,
                )
            state.update({("sensor", name): value for name, value in sensors.items()})
            state.update(
                {
                    ("model", model_id): run.prediction
                    for model_id, run in result.runs.items()
                    if run
                }
            )
            results.append(result)
        return results

    @cached_property
    def answers(self) -> list[RequestResult]:
        return self.serve()

    @cached_property
    def runs(self) -> list[tuple[dict, ModelRun]]:
        return [
            (result.row, run)
            for result in self.answers
            for run in result.runs.values()
            if run
        ]

    def plan_requests(self):
        for res in self.answers:
            for name in res.wanted:
                reachable = res.reached_by(name)
                model_lists = sorted(reachable & res.available), sorted(
                    reachable - res.available
                )
                yield res.row["request_id"], name, res.registry.producers.get(
                    name
                ), *model_lists

    def score_requests(self):
        return (
            (res.row["request_id"], model_id, *res.outcome(model_id))
            for res in self.answers
            for model_id in res.runs
        )

    def format_predictions(self):
        for res in self.answers:
            for name in res.wanted:
                value = res.outcome(res.registry.producers.get(name))[1]
                if value is not None:
                    labels = {
                        "occupancy": f"{100 * value:.1f}%",
                        "energy": f"{value:.1f} W",
                        "temp": f"{value:.1f} °C",
                        "hvac": f"{value:.1f} °C",
                        "humidity": f"{value:.1f}%",
                        "co2": f"{value:.0f} PPM",
                        "anomaly": f"{'ANOMALY' if value >= 0.5 else 'NORMAL'} ({value:.2f})",
                        "": f"{value:.3f}",
                    }
                    yield res.row["request_id"], name, value, next(
                        text for key, text in labels.items() if key in name
                    )

    def score_applications(self):
        for res in self.serve(
            wanted=lambda registry: set().union(*registry.applications.values())
        ):
            for application, outputs in res.registry.applications.items():
                for name in outputs:
                    status, prediction, _ = res.outcome(
                        res.registry.producers.get(name)
                    )
                    status = (
                        "degraded"
                        if res.fallbacks_among(res.reached_by(name))
                        else status
                    )
                    status = status if name in res.registry.producers else "unknown"
                    yield res.row["request_id"], application, name, prediction, status

    def degradation_drill(self):
        outputs = {"predicted_energy", "hvac_setpoint", "predicted_comfort_index"}
        baseline = self.serve(None, lambda _: outputs, lambda _: [])
        degraded = self.serve(
            None,
            lambda _: outputs,
            lambda registry: [registry.producers.get("predicted_occupancy")],
        )
        for pair in zip(baseline, degraded):
            for name in outputs & set(pair[0].registry.producers):
                values = (res.outcome(res.registry.producers[name])[1] for res in pair)
                yield pair[0].row["request_id"], name, *values, *(
                    res.fallbacks_among(res.reached_by(name)) for res in pair
                )

    def request_fallback_log(self):
        for request, run in self.runs:
            for pos, item in enumerate(run.model.inputs):
                if run.origins[pos] != "live":
                    key = (
                        request["request_id"],
                        request["registry_id"],
                        run.model.id,
                        pos,
                    )
                    yield *key, item["name"], item["source"], run.values[
                        pos
                    ], run.origins[pos]

    def fallback_totals(self):
        origin_counts = defaultdict(Counter)
        for request, run in self.runs:
            for pos, item in enumerate(run.model.inputs):
                key = (
                    request["site_id"],
                    request["registry_id"],
                    run.model.id,
                    pos,
                    item["name"],
                    item["source"],
                )
                origin_counts[key][run.origins[pos]] += 1
        return (
            (*key, n.total(), n["last-known"], n["default"])
            for key, n in origin_counts.items()
            if n["live"] < n.total()
        )

    def stream_score_requests(self):
        for res in self.serve(order=["request_id"]):
            for name in res.wanted & set(res.registry.producers):
                status, prediction, _ = res.outcome(res.registry.producers[name])
                yield res.row[
                    "request_id"
                ], name, prediction, status, res.fallbacks_among(res.runs)

    @cached_property
    def explained(self) -> list[tuple[dict, ModelRun, list[float], list[int]]]:
        explanations = []
        for request, run in self.runs:
            shap_values = exact_shapley_values(
                len(run.values),
                lambda coalition, run=run: run.model.predict(run.values, coalition),
            )
            remaining, ranking = list(range(len(shap_values))), []
            while remaining:
                max_magnitude = max(abs(shap_values[pos]) for pos in remaining)
                ranking.append(
                    next(
                        pos
                        for pos in remaining
                        if abs(shap_values[pos]) >= max_magnitude - 1e-9
                    )
                )
                remaining.remove(ranking[-1])
            explanations.append((request, run, shap_values, ranking))
        return explanations

    def explain_predictions(self):
        for request, run, shap_values, ranking in self.explained:
            for rank, pos in enumerate(ranking[:3], start=1):
                effect = (
                    run.values[pos],
                    shap_values[pos],
                    "increases" if shap_values[pos] > 0 else "decreases",
                )
                yield request["request_id"], run.model.id, rank, run.model.inputs[pos][
                    "name"
                ], *effect

    def model_input_importance(self):
        samples_by_input = defaultdict(list)
        for request, run, shap_values, ranking in self.explained:
            for pos, item in enumerate(run.model.inputs):
                samples_by_input[
                    request["registry_id"], run.model.id, pos, item["name"]
                ].append((abs(shap_values[pos]), ranking[0] == pos))
        for key, samples in samples_by_input.items():
            magnitudes, is_top_ranked = zip(*samples)
            yield *key, len(samples), fmean(magnitudes), sum(is_top_ranked)

    def baseline_attributions(self, min_inputs: int = 1):
        runs_by_model = defaultdict(list)
        for request, run in self.runs:
            if len(run.values) >= min_inputs:
                runs_by_model[run.model].append((request, run))
        for model, runs in runs_by_model.items():
            background = [
                fmean(values) for values in zip(*(run.values for _, run in runs))
            ]
            for request, run in runs:

                def value_fn(coalition, model=model, run=run, background=background):
                    return model.predict(
                        [
                            run.values[pos] if pos in coalition else mean
                            for pos, mean in enumerate(background)
                        ]
                    )

                for pos, shap_value in enumerate(
                    exact_shapley_values(len(background), value_fn)
                ):
                    name = model.inputs[pos]["name"]
                    yield request["request_id"], model.id, pos, name, run.values[
                        pos
                    ], background[pos], shap_value

    def wide_model_attributions(self):
        return ((*row[:5], row[6]) for row in self.baseline_attributions(min_inputs=11))

    @cached_property
    def daily_answers(self) -> list[RequestResult]:
        results = []
        for registry in self.registries.values():
            state = {}
            for day in (day for day in self.days if day["site_id"] == registry.site):
                results.append(RequestResult(day, registry, registry.runnable, set()))
                sensors = {
                    name: day[name]
                    for name in (*VALUE_COLUMNS, *HISTORY_FEATURES)
                    if day[name] is not None
                }
                for model_id in registry.models:
                    self._run(results[-1], model_id, sensors, day["obs_date"], state)
                state.update(
                    {("sensor", name): value for name, value in sensors.items()}
                )
        return results

    def backfill_daily_predictions(self):
        for res in self.daily_answers:
            yield from (
                (
                    res.registry.id,
                    res.row["obs_date"],
                    m,
                    res.registry.site,
                    *res.outcome(m),
                )
                for m in res.registry.models
            )

    def daily_outputs(self):
        for res in self.daily_answers:
            for name, producer in res.registry.producers.items():
                status, prediction, _ = res.outcome(producer)
                yield res.registry.id, res.row[
                    "obs_date"
                ], name, res.registry.site, prediction, status

    def write_back_metrics(self):
        eval_pairs = defaultdict(list)
        for res in self.daily_answers:
            for run in res.runs.values():
                if (
                    run
                    and not run.fallbacks
                    and res.row.get(run.model.target[0]) is not None
                ):
                    eval_pairs[run.model].append(
                        (res.row[run.model.target[0]], run.prediction)
                    )
        for r, m in self.models:
            if len(eval_pairs[m]) < 20:
                yield r.id, m.id, False, *m.recorded
                continue
            actuals, errors = [actual for actual, _ in eval_pairs[m]], [
                abs(actual - predicted) for actual, predicted in eval_pairs[m]
            ]
            mean = fmean(actuals)
            ss_total = sum((actual - mean) ** 2 for actual in actuals)
            r2 = (
                float(not any(errors))
                if len(set(actuals)) == 1
                else 1 - sum(e * e for e in errors) / ss_total
            )
            yield r.id, m.id, True, round(r2, 3), round(fmean(errors), 3), len(errors)

    def compare_registries(self):
        for output in (
            "predicted_occupancy",
            "predicted_temperature",
            "predicted_humidity",
            "predicted_energy",
        ):
            errors_by_day = defaultdict(dict)
            errors_by_site = defaultdict(lambda: defaultdict(list))
            for res in self.daily_answers:
                run = res.runs.get(res.registry.producers.get(output))
                actual = res.row[TARGET_OF_OUTPUT[output]]
                if run and actual is not None:
                    error = None if run.fallbacks else abs(run.prediction - actual)
                    errors_by_day[res.registry.site, res.row["obs_date"]][
                        res.registry.id
                    ] = error
            for (site, _), candidates in errors_by_day.items():
                if len(candidates) > 1 and None not in candidates.values():
                    for registry_id, error in candidates.items():
                        errors_by_site[site][registry_id].append(error)
            for site, candidates in errors_by_site.items():
                best = min(
                    (fmean(errors), registry_id)
                    for registry_id, errors in candidates.items()
                )[1]
                yield from (
                    (r, output, site, len(errors), fmean(errors), r == best)
                    for r, errors in candidates.items()
                )
