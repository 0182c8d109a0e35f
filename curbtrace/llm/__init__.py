"""Operations that turn raw web text into training data."""
