"""Training and scoring for boosted trees, recurrent networks and the lightweight models built on their outputs."""
