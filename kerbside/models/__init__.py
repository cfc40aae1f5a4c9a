"""Models trained on observed trips and persisted so that training and scoring can run separately."""
