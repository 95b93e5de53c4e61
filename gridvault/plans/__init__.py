"""The grid warehouse: vault loads, dimensions, facts, reports and checks composed from operators."""
