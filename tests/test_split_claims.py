"""Test that claims inherit their policy's split and that the join excludes policies without claims."""

from calibrant.plans.motor import book, models
from tests.support import collect_sorted_rows


def test_all_policies_are_split_but_only_those_with_claims_are_joined(
    spark, made_up_tables, monkeypatch
):
    joined_ids = set()
    original_paid_claims = models.paid_claims

    def spy_paid_claims(claims, policies):
        joined_ids.update(
            row.policy_id for row in policies.select("policy_id").collect()
        )
        return original_paid_claims(claims, policies)

    monkeypatch.setattr(models, "paid_claims", spy_paid_claims)
    actual = collect_sorted_rows(
        models.split_claims(spark, made_up_tables), "claim_id", "split_name"
    )
    split_by_policy = dict(
        collect_sorted_rows(
            book.policy_stratified_split(spark, made_up_tables),
            "policy_id",
            "split_name",
        )
    )
    claims = book.read_policies_and_claims(spark, made_up_tables)[1].collect()
    matched_claims = [claim for claim in claims if claim.policy_id in split_by_policy]
    paid_claims = [
        claim
        for claim in matched_claims
        if 0 < (claim.claim_amount or 0) < float("inf")
    ]
    assert sorted(actual) == sorted(
        (claim.claim_id, split_by_policy[claim.policy_id]) for claim in paid_claims
    )
    assert (
        joined_ids
        == {claim.policy_id for claim in matched_claims}
        < set(split_by_policy)
    )


def test_split_retains_features_only_for_policies_with_claims(
    spark, made_up_tables, monkeypatch
):
    feature_cols = models.RATING_FEATURES.names
    no_claim_features = []

    def spy_split_policies(policies, seed):
        no_claim_features.extend(
            collect_sorted_rows(policies.filter("claim_nb = 0"), *feature_cols)
        )
        return book.split_policies(policies, seed=seed)

    monkeypatch.setattr(models, "split_policies", spy_split_policies)
    actual = collect_sorted_rows(
        models.split_claims(spark, made_up_tables), "claim_id", *feature_cols
    )
    policies_df, claims_df = book.read_policies_and_claims(spark, made_up_tables)
    expected = collect_sorted_rows(
        models.paid_claims(claims_df, policies_df), "claim_id", *feature_cols
    )
    # Compare as strings because a NaN density does not equal itself.
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert set(no_claim_features) == {(None,) * len(feature_cols)}
