"""Analytics on the fact table: demand, supply, emissions, curtailment and data quality."""
