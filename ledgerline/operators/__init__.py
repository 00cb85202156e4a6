"""Domain-agnostic distributed operators, with no article or company logic."""
