"""Tests that claim reconciliation does not broadcast policy IDs, even if the policy table is small on disk."""

from calibrant.operators.claims import orphan_claims


def test_finds_orphan_claims_without_broadcasting_policy_ids(table):
    policies_df = table("policy_id bigint", [(1,), (2,), (2,), (None,)])
    claims_df = table(
        "policy_id bigint, claim_amount double",
        [(1, 5.0), (3, 2.0), (3, None), (None, 1.0)],
    )
    orphans_df = orphan_claims(policies_df, claims_df)
    assert {row.policy_id: row[1:] for row in orphans_df.collect()} == {
        3: (2, 2.0),
        None: (1, 1.0),
    }
    assert "Broadcast" not in orphans_df._jdf.queryExecution().executedPlan().toString()
