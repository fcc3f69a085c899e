"""Tests for award modifications: latest action selection, scope filtering and cost growth."""

from datetime import date, datetime

from ledgersieve import AwardScope
from ledgersieve.operators import actions
from tests.support import award, awards, raw, values

SCOPE = AwardScope(agency="Works")


def make_action(award_id, action_date, received=1, **fields):
    return {
        "award_id": award_id,
        "action_date": action_date and date.fromisoformat(action_date),
        "received_at": datetime(2025, 1, received),
        "awarding_agency": "Works",
        "award_type": "A",
        **fields,
    }


def test_selects_latest_action_by_date_then_arrival_time_then_id(spark):
    rows = [
        make_action("by date", "2024-01-02", received=1),
        make_action("by date", "2024-01-01", received=9),
        make_action("by date", None, received=9),
        make_action("by arrival", "2024-01-01", received=2),
        make_action("by arrival", "2024-01-01", received=1),
        make_action("by id", None),
        make_action("by id", None),
        make_action(None, "2024-01-01"),
    ]
    latest_actions = actions.get_latest_actions(raw(spark, "award_actions", rows))
    assert values(latest_actions, "action_id") == [1, 4, 7]


def test_scope_filter_uses_only_latest_action(spark):
    rows = [
        make_action("old but modified in time", "2019-01-01"),
        make_action("old but modified in time", "2024-09-30"),
        make_action("modified afterwards", "2024-09-30"),
        make_action("modified afterwards", "2024-10-01"),
        make_action("subaward", "2023-01-01", is_subaward=True),
        make_action("other type", "2023-01-01", award_type="a"),
    ]
    population = actions.select_in_scope_awards(
        raw(spark, "award_actions", rows), SCOPE
    )
    assert values(population, "award_id") == ["old but modified in time"]


def test_awards_without_actions_can_be_scoped_by_custom_date_column(spark):
    days = ["2022-09-30", "2022-10-01", None]
    rows = (award(1, day, awarding_agency="Works", award_type="B") for day in days)
    in_scope = actions.is_in_scope(SCOPE, "start_date_parsed", subaward_flag=None)
    assert values(awards(spark, *rows).filter(in_scope), "start_date") == ["2022-10-01"]


def test_cost_growth_compares_first_positive_amount_to_latest_amount(spark):
    amounts = {
        "grown": [None, 0, 100, 900, 150],
        "cancelled": [100, 900, 0],
        "unknown": [100, 900, None],
        "just under": [100, 149.99],
        "single": [100],
    }
    rows = [
        make_action(award_id, f"2024-01-0{day}", award_amount=amount)
        for award_id, history in amounts.items()
        for day, amount in enumerate(history, start=1)
    ]
    cost_growth = actions.award_cost_growth(raw(spark, "award_actions", rows))
    assert values(cost_growth, "award_id", "growth_pct") == [("grown", 50.0)]
