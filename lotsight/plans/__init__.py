"""Business plans: sales forecasting and player-risk scoring, DataFrame in and out."""
