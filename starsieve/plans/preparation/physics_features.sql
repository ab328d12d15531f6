WITH signals AS (
    -- include: finite_signals
)
-- include: physics_of_signals
