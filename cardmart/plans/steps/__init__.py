"""Individual load and audit steps, for inspecting each step's effect on a full table."""
