"""Models trained on scenes: visibility classification, height imputation and viewpoint clustering."""
