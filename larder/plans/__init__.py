"""Jobs built from the operators: staging, model, marts, the whole load and reports."""
